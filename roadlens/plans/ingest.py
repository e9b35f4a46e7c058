"""Load each source's responses into its table and quarantine unusable responses."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, array_size, col, when

from roadlens.operators.rows import union_all
from roadlens.session import materialize, run_concurrently
from roadlens.sources import case_details, crash_lists, sensor_pages, weather
from roadlens.sources.responses import (
    REJECTS,
    Responses,
    get_rejects,
    select_latest_and_rejected,
    filter_usable,
)
from roadlens.sources.sensor_pages import DEFAULT_PAGE, Page
from roadlens.sources.tables import AppendableTable, VersionedTable
from roadlens.sources.warehouse import Warehouse


def get_rejects_table(warehouse: Warehouse, source: str) -> AppendableTable:
    """Return the table that stores a source's unusable responses with their status, reason and body."""
    return AppendableTable(
        warehouse.spark, warehouse.path(f"{source}_rejects"), REJECTS
    )


def _load_with_rejects(
    warehouse: Warehouse,
    table: VersionedTable,
    df: DataFrame,
    decoded: DataFrame,
    source: str,
) -> DataFrame:
    write_rejects = partial(
        get_rejects_table(warehouse, source).replace, get_rejects(decoded, source)
    )
    return run_concurrently(
        warehouse.spark, [partial(table.replace, df), write_rejects]
    )[0]


def ingest_weather(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the weather table with each site's latest usable response and return the table."""
    decoded = materialize(
        select_latest_and_rejected(weather.decode(responses), weather.REQUEST)
    )
    return _load_with_rejects(
        warehouse,
        warehouse.weather,
        weather.days(filter_usable(decoded)),
        decoded,
        weather.SOURCE,
    )


def ingest_crash_lists(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the crashes table with the latest usable response per site and page and return the table."""
    decoded = materialize(
        select_latest_and_rejected(crash_lists.decode(responses), crash_lists.REQUEST)
    )
    return _load_with_rejects(
        warehouse,
        warehouse.crashes,
        crash_lists.parse_records(filter_usable(decoded)),
        decoded,
        crash_lists.SOURCE,
    )


def ingest_ozone(
    responses: DataFrame, warehouse: Warehouse, page: Page = DEFAULT_PAGE
) -> DataFrame:
    """Overwrite the ozone table with each sensor's latest usable response for ``page`` and return the table."""
    decoded = materialize(
        select_latest_and_rejected(
            sensor_pages.decode(page.asked(responses)), sensor_pages.REQUEST
        )
    )
    return _load_with_rejects(
        warehouse,
        warehouse.ozone,
        sensor_pages.explode_readings(filter_usable(decoded)),
        decoded,
        sensor_pages.SOURCE,
    )


def ingest_landed_weather(payloads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load every valid payload from a landing folder and return one audit row per input payload.

    Several payloads may cover the same day, so daily rows are written to ``landed_weather`` with their
    source response ID.
    """
    decoded = weather.decode(payloads)
    is_accepted = col("reason").isNull()
    decoded = materialize(decoded.withColumn("body", when(~is_accepted, col("body"))))
    days = weather.days(filter_usable(decoded), "response_id")
    _load_with_rejects(
        warehouse, warehouse.table("landed_weather"), days, decoded, "landed_weather"
    )

    daily = when(is_accepted, col("payload.daily"))
    positive_precip = F.filter(
        daily[weather.MEASURE_FIELDS["precip_sum"]], lambda amount: amount > 0
    )
    return decoded.select(
        "response_id",
        is_accepted.alias("accepted"),
        array_size(daily["time"]).cast("bigint").alias("day_count"),
        array_min(daily["time"]).alias("first_date"),
        array_max(daily["time"]).alias("last_date"),
        array_size(positive_precip).cast("bigint").alias("wet_days"),
    )


def quarantine(responses: Responses, warehouse: Warehouse) -> DataFrame:
    """Store the unusable responses from all four sources with their payloads and return the stored rows."""
    rejects = [
        get_rejects(weather.decode(responses.weather), weather.SOURCE),
        get_rejects(
            crash_lists.decode(responses.crash, ["state_case"]), crash_lists.SOURCE
        ),
        get_rejects(case_details.decode(responses.detail), case_details.SOURCE),
        get_rejects(sensor_pages.decode(responses.sensor), sensor_pages.SOURCE),
    ]
    return warehouse.table(REJECTS).replace(union_all(rejects))
