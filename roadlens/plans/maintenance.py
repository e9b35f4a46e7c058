"""Incremental maintenance of derived tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from roadlens.analytics import facts
from roadlens.functions.dates import year_month
from roadlens.operators.joins import lookup_join
from roadlens.operators.rows import union_all
from roadlens.plans import enrichment, views
from roadlens.schemas import SITE_DAY_KEY, WEATHER_MEASURES, Schema
from roadlens.session import materialize, new_scratch_path
from roadlens.sources.tables import PartitionedTable, AppendableTable
from roadlens.sources.warehouse import Warehouse

PRECIP_REPORT_SCHEMA = Schema(
    "precip_report",
    {
        "site_id": "bigint",
        "precipitation_buckets": "string",
        "crash_count": "bigint",
        "total_days": "bigint",
        **dict.fromkeys(
            ("crash_freq", "avg_fatals", "avg_vehicles_involved"), "double"
        ),
    },
    key=("site_id", "precipitation_buckets"),
)

DAILY_SITE_FACTS_SCHEMA = Schema(
    "daily_site_facts",
    {
        "site_id": "bigint",
        "date": "string",
        **dict.fromkeys((*WEATHER_MEASURES, "ozone_ppm"), "double"),
        **dict.fromkeys(("crash_count", "fatals", "vehicles"), "bigint"),
    },
    key=("site_id", "date"),
)
# Updates also write each row's change type. Readers that use the declared schema don't see this column.
_UPDATED_FACTS_SCHEMA = Schema(
    DAILY_SITE_FACTS_SCHEMA.name,
    {**DAILY_SITE_FACTS_SCHEMA.types, "change": "string"},
    DAILY_SITE_FACTS_SCHEMA.key,
)


def _build_precip_report(
    weather: DataFrame, crashes: DataFrame, cache: DataFrame
) -> DataFrame:
    return views.evaluate(
        "crashes_precip_freq", weather=weather, crashes=crashes, case_specifics=cache
    )


def store_precip_report(
    weather: DataFrame, crashes: DataFrame, warehouse: Warehouse
) -> None:
    """Compute and store the precipitation frequency report for all sites, using the cached crash dates."""
    warehouse.upsert_table(PRECIP_REPORT_SCHEMA).replace(
        _build_precip_report(weather, crashes, warehouse.case_specifics.read())
    )


def update_precip_report(
    weather: DataFrame,
    crashes: DataFrame,
    detail_responses: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Add new crash dates to the cache and recompute the stored report for the affected sites only.

    The report is written before the cache, so if a run fails between the two writes, the retry reapplies
    the same dates. Returns the report with ``added_crashes``, the change in each crash count.
    """
    report = warehouse.upsert_table(PRECIP_REPORT_SCHEMA)
    previous_counts = report.read().select(
        "site_id", col("precipitation_buckets").alias("bucket"), "crash_count"
    )

    cache = warehouse.case_specifics.read()
    new_details = materialize(enrichment.new_details(crashes, cache, detail_responses))
    # Write the site IDs out so Spark has size statistics and can broadcast a small list to avoid a shuffle.
    affected_sites = AppendableTable(
        warehouse.spark, new_scratch_path(warehouse.spark)
    ).replace(new_details.select("site_id").distinct())
    inputs = (weather, crashes, cache.unionByName(new_details))
    report.upsert(
        _build_precip_report(
            *(lookup_join(df, affected_sites, ["site_id"], "semi") for df in inputs)
        )
    )
    warehouse.case_specifics.append(new_details)

    join_condition = expr(
        "after.site_id = before.site_id AND precipitation_buckets <=> bucket"
    )
    return (
        report.read()
        .alias("after")
        .join(previous_counts.alias("before"), join_condition, "left")
        .selectExpr(
            "after.*",
            "after.crash_count - coalesce(before.crash_count, 0) AS added_crashes",
        )
    )


def get_daily_facts_table(
    warehouse: Warehouse, schema: Schema = DAILY_SITE_FACTS_SCHEMA
) -> PartitionedTable:
    """Return the daily facts table, partitioned by month (``YYYY-MM``)."""
    return PartitionedTable(
        warehouse.spark,
        warehouse.path(schema.name),
        schema,
        {"period": year_month("date")},
    )


def write_daily_facts(
    site_days: DataFrame,
    warehouse: Warehouse,
    months: Sequence[str] | None = None,
    schema: Schema = DAILY_SITE_FACTS_SCHEMA,
) -> DataFrame:
    """Write site-days with ozone and crash totals, overwriting all partitions or only ``months``; return the table."""
    table = get_daily_facts_table(warehouse, schema)
    if months is None:
        return table.replace(site_days)
    table.replace_partitions(
        [f"period={month}" for month in months],
        site_days.filter(year_month("date").isin(*months)),
    )
    return table.read()


def diff_daily_facts(warehouse: Warehouse, dated_crashes: DataFrame) -> DataFrame:
    """Compute daily facts from the warehouse and ``dated_crashes``, with each row's ``change`` from the stored facts.

    A stored day that no longer has weather is marked ``removed``. Weather, crashes, readings and stored facts are
    combined in a single shuffle, range-partitioned by date and sensor, which also clusters rows for the write by month.
    """
    table = get_daily_facts_table(warehouse)
    value_columns = DAILY_SITE_FACTS_SCHEMA.columns[len(SITE_DAY_KEY) :]
    site_rows = union_all(
        [
            warehouse.weather.read().select(
                *SITE_DAY_KEY, *WEATHER_MEASURES, lit(True).alias("observed")
            ),
            dated_crashes.select(
                *SITE_DAY_KEY, *facts.SEVERITY_COLUMNS, lit(1).alias("crash_count")
            ),
            table.read().withColumn("stored", lit(True)),
        ]
    )
    site_rows = facts.with_site_columns(site_rows, warehouse.sites.read(), "sensor_id")
    # Sites without a sensor share no readings, so their rows don't need to be in the same partition.
    partition_columns = ["date", "sensor_id", "lone_site"]
    combined = union_all(
        [site_rows, facts.aggregate_sensor_days(warehouse.ozone.read())]
    ).filter(col("date").isNotNull())
    combined = combined.withColumn(
        "lone_site", when(col("sensor_id").isNull(), col("site_id"))
    )

    agg_templates = dict.fromkeys(value_columns, "max({})")
    agg_templates |= dict.fromkeys(
        ("crash_count", *facts.SEVERITY_COLUMNS), "coalesce(sum({}), 0)"
    )
    new_values = (
        expr(template.format(f"if(stored, NULL, {name})")).alias(name)
        for name, template in agg_templates.items()
    )
    stored_values = struct(
        *(expr(f"max(if(stored, {name}, NULL)) AS {name}") for name in value_columns)
    )
    change_type = (
        when(col("observed").isNull(), "removed")
        .when(col("stored").isNull(), "added")
        .when(col("before").eqNullSafe(struct(*value_columns)), "unchanged")
        .otherwise("changed")
    )
    return table.in_place(
        combined.repartitionByRange(*partition_columns)
        .groupBy(*partition_columns, "site_id")
        .agg(
            *new_values,
            stored_values.alias("before"),
            F.max("observed").alias("observed"),
            F.max("stored").alias("stored"),
        )
        .withColumn(
            "ozone_ppm", F.max("ozone_ppm").over(Window.partitionBy(*partition_columns))
        )
        .filter("observed OR stored")
        .select(*DAILY_SITE_FACTS_SCHEMA.columns, change_type.alias("change"))
    )


def update_daily_facts(warehouse: Warehouse) -> DataFrame:
    """Sync the stored facts with the warehouse tables, rewriting only the monthly partitions that changed.

    Returns the stored facts with this update's ``change``: ``added``, ``changed`` or ``unchanged``.
    """
    dated_crashes = facts.join_crash_dates(
        warehouse.crashes.read(), warehouse.case_specifics.read(), few_copies=True
    )
    diff = materialize(diff_daily_facts(warehouse, dated_crashes))
    changed_months = [
        row[0]
        for row in diff.filter("change <> 'unchanged'")
        .select(year_month("date"))
        .distinct()
        .collect()
    ]
    if not changed_months:
        return (
            get_daily_facts_table(warehouse)
            .read()
            .withColumn("change", lit("unchanged"))
        )
    updated = write_daily_facts(
        diff.filter("change <> 'removed'"),
        warehouse,
        changed_months,
        _UPDATED_FACTS_SCHEMA,
    )
    return updated.withColumn(
        "change",
        when(year_month("date").isin(*changed_months), col("change")).otherwise(
            "unchanged"
        ),
    )
