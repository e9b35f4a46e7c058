"""Compact the response logs to one response per request without changing what a refresh loads."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from roadlens import schemas
from roadlens.operators.rows import union_all
from roadlens.session import materialize, run_concurrently
from roadlens.sources.decoders import judged
from roadlens.sources.responses import FETCH_ORDER
from roadlens.sources.tables import AppendableTable


def get_archive_table(log: AppendableTable) -> AppendableTable:
    """Return the archive table for responses that compaction removes from ``log``."""
    return AppendableTable(log.spark, f"{log.path}_archive", log.schema)


def compact_logs(logs: Sequence[AppendableTable]) -> DataFrame:
    """Compact each log and return one row per retained response, with its request's ``archived`` count."""
    run_concurrently(logs[0].spark, [partial(compact_log, log) for log in logs])
    return union_all(map(_describe_log, logs))


def compact_log(log: AppendableTable) -> None:
    """Retain each request's latest usable response, falling back to its latest failure, and archive the rest.

    Case lookups retain the earliest usable response, since a cached date is never refreshed. The archive is
    written first and skips responses it already has, so an interrupted run cannot lose or duplicate data.
    """
    responses = log.read()
    archive = get_archive_table(log)
    fetch_order = struct(*FETCH_ORDER)
    agg_fn = F.min if log.schema == schemas.DETAIL_RESPONSES else F.max
    retained_ids = materialize(
        judged(responses, log.schema)
        .groupBy(*_get_request_key(log))
        .agg(
            coalesce(
                agg_fn(when(col("reason").isNull(), fetch_order)), F.max(fetch_order)
            ).alias("kept")
        )
        .select("kept.response_id")
    )
    deduplicated = responses.dropDuplicates(["response_id"])
    archive.append(
        deduplicated.join(
            retained_ids.union(archive.read().select("response_id")),
            "response_id",
            "anti",
        )
    )
    log.replace(deduplicated.join(retained_ids, "response_id", "semi"))


def _get_request_key(log: AppendableTable) -> list[str]:
    """Return the columns that identify a request; the first is the site or sensor ID."""
    return log.schema.columns[1 : log.schema.columns.index("fetched_at")]


def _describe_log(log: AppendableTable) -> DataFrame:
    request_key = _get_request_key(log)
    outcome = struct(*FETCH_ORDER, col("reason").isNull().alias("is_usable")).alias(
        "kept"
    )
    return (
        union_all(
            [
                judged(log.read(), log.schema).select(*request_key, outcome),
                get_archive_table(log).read().select(*request_key),
            ]
        )
        .groupBy(*request_key)
        .agg(
            F.max("kept").alias("kept"),
            count_if(col("kept").isNull()).alias("archived"),
        )
        .select(
            lit(log.schema.name.removesuffix("_responses")).alias("source"),
            "kept.response_id",
            col(request_key[0]).alias("owner_id"),
            "kept.fetched_at",
            "kept.is_usable",
            "archived",
        )
    )
