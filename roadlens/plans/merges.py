"""Incremental loads that preserve history by appending or upserting instead of overwriting tables.

Each load is idempotent and rewrites only the partitions affected by the incoming rows.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from roadlens import schemas
from roadlens.functions.dates import in_study_window
from roadlens.operators.joins import anti_join
from roadlens.operators.rows import all_not_null, last_per_key, union_all
from roadlens.plans import enrichment, ingest, maintenance, views
from roadlens.schemas import CASE_YEAR_KEY, SITE_DAY_KEY
from roadlens.session import materialize, run_concurrently
from roadlens.sources import crash_lists, sensor_pages, weather
from roadlens.sources.folders import Folder
from roadlens.sources.responses import (
    FETCH_ORDER,
    Responses,
    get_latest_usable,
    filter_usable,
)
from roadlens.sources.tables import PartitionedTable, VersionedTable
from roadlens.sources.warehouse import Warehouse

# Deduplication keeps the most severe row per crash; the other columns are deterministic tie-breakers.
CRASH_PRECEDENCE = [
    "fatals",
    "vehicles",
    "city",
    "county",
    "latitude",
    "longitude",
    "state",
    "road_occurred",
]


def merge_responses(
    responses: Responses, run_date: str, warehouse: Warehouse
) -> DataFrame:
    """Run an incremental refresh: merge all four sources, update the daily facts and publish the views.

    Unusable responses are quarantined and never cause stored rows to be dropped, so no site or source needs
    to be skipped. Rerun to recover from an interruption. Returns the result of ``update_daily_facts``.
    """
    merged_versions = Folder(warehouse.spark, warehouse.path("merged_versions"))

    def merge(
        table: VersionedTable,
        deduplicate: Callable[[DataFrame], object],
        load: Callable[[], object],
    ) -> None:
        # A table version that wasn't written by a merge may contain duplicates, so deduplicate it first.
        if not merged_versions.holds(f"{table.schema.name}-{table.version()}"):
            deduplicate(table.read())
        load()
        merged_versions.mark(f"{table.schema.name}-{table.version()}")

    def merge_time_series(table: PartitionedTable, load: Callable[[], object]) -> None:
        merge(
            table,
            lambda df: table.replace(table.clustered(df, table.schema.key).distinct()),
            load,
        )

    def merge_crashes_then_dates() -> None:
        deduplicate = partial(adopt_crashes, warehouse=warehouse)
        merge(
            warehouse.crashes,
            deduplicate,
            partial(upsert_crashes, responses.crash, warehouse),
        )
        cache = warehouse.case_specifics
        dates = enrichment.date_by_case_year(
            warehouse.crashes.read(), cache.read(), responses.detail, warehouse
        )
        cache.append(dates.filter("origin = 'lookup'"))

    run_concurrently(
        warehouse.spark,
        [
            merge_crashes_then_dates,
            partial(
                merge_time_series,
                warehouse.weather,
                partial(append_new_weather_days, responses.weather, warehouse),
            ),
            partial(
                merge_time_series,
                warehouse.ozone,
                partial(backfill_ozone, responses.sensor, warehouse, run_date),
            ),
            partial(ingest.quarantine, responses, warehouse),
        ],
    )
    views.publish(warehouse)
    return maintenance.update_daily_facts(warehouse)


def append_new_weather_days(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the days from each site's latest usable response that aren't stored yet.

    Revisions to stored days are ignored. Returns the full table with ``is_new`` flagging the appended rows.
    """
    existing = warehouse.weather.read()
    incoming = weather.latest_days(responses).filter(col("date").isNotNull())
    appended = warehouse.weather.append(
        warehouse.weather.not_stored(incoming, SITE_DAY_KEY)
    )
    return existing.withColumn("is_new", lit(False)).unionByName(
        appended.withColumn("is_new", lit(True))
    )


def _quarantine_null_key_crashes(crashes: DataFrame, warehouse: Warehouse) -> None:
    warehouse.set_aside(schemas.CRASHES, crashes.filter(~all_not_null(CASE_YEAR_KEY)))


def adopt_crashes(crashes: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the stored table with ``crashes`` deduplicated by key, as ``upsert_crashes`` expects.

    This is a one-off migration for a table that full loads left with duplicates and null keys.
    """
    _quarantine_null_key_crashes(crashes, warehouse)
    table = warehouse.crashes
    valid_crashes = crashes.filter(all_not_null(CASE_YEAR_KEY))
    table.replace(table.last_per_key(valid_crashes, CASE_YEAR_KEY, CRASH_PRECEDENCE))


def upsert_crashes(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the latest usable crash lists into the crashes table, keyed by site, case number and year.

    Incoming rows take precedence; rows with a null year or case number go to ``crashes_quarantine``.
    Returns the full table with ``action``: ``inserted``, ``replaced`` or ``kept``.
    """
    table = warehouse.crashes
    incoming = materialize(
        crash_lists.parse_records(
            get_latest_usable(crash_lists.decode(responses), crash_lists.REQUEST)
        )
    )
    affected_partitions = table.partitions_of(
        incoming.filter(all_not_null(CASE_YEAR_KEY))
    )
    combined = (
        table.read_partitions(affected_partitions)
        .withColumn("is_incoming", lit(False))
        .unionByName(incoming.withColumn("is_incoming", lit(True)))
    )
    valid_crashes = combined.filter(all_not_null(CASE_YEAR_KEY))
    _quarantine_null_key_crashes(combined, warehouse)
    deduplicated = table.last_per_key(
        valid_crashes, CASE_YEAR_KEY, ["is_incoming", *CRASH_PRECEDENCE]
    )
    merged = table.replace_partitions(affected_partitions, deduplicated)

    action = (
        when(~F.max("is_incoming"), "kept")
        .when(F.min("is_incoming"), "inserted")
        .otherwise("replaced")
    )
    actions = valid_crashes.groupBy(*CASE_YEAR_KEY).agg(action.alias("action"))
    unaffected_rows = table.read_partitions(
        affected_partitions, invert=True
    ).withColumn("action", lit("kept"))
    return unaffected_rows.unionByName(merged.join(actions, CASE_YEAR_KEY))


def backfill_ozone(
    responses: DataFrame, warehouse: Warehouse, run_date: str
) -> DataFrame:
    """Upsert readings within the run's weather window, from any page, into the ozone table.

    The latest reading per sensor and day is used, even if its value is null. Returns the full table with
    ``is_fetched`` flagging the rows that came from the responses.
    """
    table = warehouse.ozone
    key = list(schemas.OZONE.key)
    readings = sensor_pages.explode_readings(
        filter_usable(sensor_pages.decode(responses)), *FETCH_ORDER, "position"
    )
    in_window = readings.filter(in_study_window(col("datetime"), run_date))
    latest_readings = materialize(
        last_per_key(in_window, key, [*FETCH_ORDER, "position"]).select(
            *schemas.OZONE.columns
        )
    )

    affected_partitions = table.partitions_of(latest_readings)
    retained = anti_join(
        table.read_partitions(affected_partitions), latest_readings, key
    )
    merged = table.replace_partitions(
        affected_partitions, retained.unionByName(latest_readings)
    )
    flagged = merged.join(
        latest_readings.select(*key, lit(True).alias("is_fetched")), key, "left"
    )
    return union_all(
        [flagged, table.read_partitions(affected_partitions, invert=True)]
    ).fillna(False, "is_fetched")
