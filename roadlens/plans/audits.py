"""Data quality checks for unenforced constraints on the stored tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from roadlens import schemas
from roadlens.analytics import facts
from roadlens.functions.dates import case_date, is_real_day
from roadlens.functions.geo import has_valid_coordinates
from roadlens.operators.joins import lookup_join, prevent_broadcast, anti_join
from roadlens.operators.rows import all_not_null, union_all
from roadlens.schemas import CASE_KEY, CASE_YEAR_KEY, SITE_DAY_KEY
from roadlens.session import run_concurrently
from roadlens.sources.sensor_pages import is_ozone_in_ppm, convert_to_ppm
from roadlens.sources.warehouse import Warehouse

# Maps each table name to its composite key: (owner column, key column within that owner).
_KEYS_BY_TABLE = {schema.name: schema.key for schema in schemas.STORED_TABLES}
# Maximum number of 64-bit words in the bitmap of candidate key violations, regardless of table size.
_BITMAP_WORDS = 2**18


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's position, data type, null count and table row count, scanning each table once."""

    def describe_table(name: str, table: DataFrame) -> DataFrame:
        column_stats = (
            f"named_struct('column_name', '{column.lower()}', 'position', {position}, 'data_type', '{data_type}', "
            f"'row_count', count(*), 'null_count', count(*) - count(`{column}`))"
            for position, (column, data_type) in enumerate(table.dtypes, start=1)
        )
        profile = table.agg(expr(f"array({', '.join(column_stats)})").alias("columns"))
        return profile.select(lit(name).alias("table_name"), inline("columns"))

    return union_all(describe_table(name, table) for name, table in tables.items())


def summarize_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct key count and key range per table and owner, for reconciling two loads."""

    def select_keys(name: str, table: DataFrame) -> DataFrame:
        owner, key = _KEYS_BY_TABLE[name]
        return table.select(
            lit(name).alias("table_name"),
            col(owner).alias("owner_id"),
            col(key).alias("key"),
        )

    keys = union_all(select_keys(name, table) for name, table in tables.items())
    return (
        keys.groupBy("table_name", "owner_id", "key")
        .count()
        .groupBy("table_name", "owner_id")
        .agg(
            F.sum("count").alias("row_count"),
            count("key").alias("key_count"),
            F.min("key").alias("first_key"),
            F.max("key").alias("last_key"),
        )
    )


def find_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null or duplicate keys. A ``distinct_rows`` of 1 means any duplicates are exact copies."""

    def find_table_violations(name: str, table: DataFrame) -> DataFrame:
        owner, key = _KEYS_BY_TABLE[name]
        return (
            _find_violation_candidates(table, owner, key)
            .groupBy(*table.columns)
            .count()
            .groupBy(col(owner).alias("owner_id"), col(key).alias("key_value"))
            .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
            .filter("row_count > 1 OR key_value IS NULL")
            .select(lit(name).alias("table_name"), "*")
        )

    return union_all(
        find_table_violations(name, table) for name, table in tables.items()
    )


def _find_violation_candidates(table: DataFrame, owner: str, key: str) -> DataFrame:
    """Return a superset of the rows with null or duplicate keys, to reduce the number of full-row comparisons.

    Keys are counted by hash, and each candidate hash sets one bit in a bitmap that filters a second scan.
    As in a Bloom filter, hash or bit collisions can only cause false positives.
    """
    hashed = table.withColumn("_hash", xxhash64(owner, key))
    word_index = pmod(shiftright("_hash", 6), _BITMAP_WORDS)
    bit_mask = expr("shiftleft(1L, int(_hash & 63))")
    weights = hashed.groupBy("_hash").agg(
        F.sum(when(col(key).isNull(), 2).otherwise(1)).alias("weight")
    )
    bitmap = (
        weights.filter("weight > 1")
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bit_mask).alias("_bits"))
    )
    is_bit_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return hashed.join(broadcast(bitmap), is_bit_set, "semi").drop("_hash")


def find_orphan_details(crashes: DataFrame, details: DataFrame) -> DataFrame:
    """Return cached details with no matching crash. Each adds a row to the frequency views' day counts."""
    return anti_join(details.filter(col("state_case").isNotNull()), crashes, CASE_KEY)


def misdated_crashes(crashes: DataFrame, details: DataFrame) -> DataFrame:
    """Return the case numbers for which the views join a crash to a detail record from a different year."""

    def count_by_case_year(table: DataFrame, name: str) -> DataFrame:
        return (
            table.filter(all_not_null(CASE_YEAR_KEY))
            .groupBy(*CASE_YEAR_KEY)
            .agg(count("*").alias(name))
        )

    crash_years = count_by_case_year(crashes, "crash_rows").withColumnRenamed(
        "year", "crash_year"
    )
    cached_years = count_by_case_year(details, "detail_rows").withColumnRenamed(
        "year", "cached_year"
    )
    return (
        crash_years.join(cached_years, CASE_KEY)
        .selectExpr(
            *CASE_KEY,
            "crash_year",
            "cached_year",
            "crash_rows * detail_rows AS joined_rows",
            "bool_or(crash_year = cached_year) OVER (PARTITION BY site_id, state_case, crash_year) AS has_own_detail",
        )
        .filter("crash_year <> cached_year")
    )


def compute_join_coverage(
    sites: DataFrame,
    weather: DataFrame,
    ozone: DataFrame,
    crashes: DataFrame,
    details: DataFrame,
) -> DataFrame:
    """Count, per site and year, the crash rows with a detail record, a valid date, weather data and ozone data."""
    weather_days = (
        weather.select(*SITE_DAY_KEY).distinct().withColumn("with_weather", lit(True))
    )
    ozone_days = (
        ozone.selectExpr("sensor_id", "datetime AS date")
        .distinct()
        .withColumn("with_ozone", lit(True))
    )
    case_dates = facts.with_site_columns(
        details.select(*CASE_KEY, case_date().alias("date")).distinct(),
        sites,
        "sensor_id",
    )
    case_dates = lookup_join(
        case_dates, prevent_broadcast(weather_days), SITE_DAY_KEY, "left"
    )
    case_dates = lookup_join(
        case_dates, prevent_broadcast(ozone_days), facts.SENSOR_DAY_KEY, "left"
    )
    match_flags = {
        "with_detail": lit(True),
        "with_real_date": is_real_day(col("date")),
        "with_weather": col("with_weather"),
        "with_ozone": col("with_ozone"),
    }
    per_case = case_dates.groupBy(*CASE_KEY).agg(
        *(bool_or(flag).alias(name) for name, flag in match_flags.items())
    )
    return (
        crashes.groupBy(*CASE_YEAR_KEY)
        .count()
        .join(prevent_broadcast(per_case), CASE_KEY, "left")
        .groupBy("site_id", "year")
        .agg(
            F.sum("count").alias("crash_rows"),
            *(expr(f"sum(if({name}, count, 0)) AS {name}") for name in match_flags),
        )
    )


def audit_sensor_assignments(
    sites: DataFrame, sensors: DataFrame, weather: DataFrame, ozone: DataFrame
) -> DataFrame:
    """Validate each site's manually assigned sensor and count the weather days it covers.

    A day is covered if it has an ozone reading in any convertible unit. The studies use only ppm readings,
    so the finding is ``other_units`` if no covered day was reported in ppm.
    """
    readings = (
        convert_to_ppm(ozone)
        .filter(all_not_null(["datetime", "mean_values"]))
        .groupBy("sensor_id", col("datetime").alias("date"))
        .agg(bool_or(col("reported_units") == "ppm").alias("in_ppm"))
    )
    coverage = (
        facts.with_ozone(facts.aggregate_site_days(weather), sites, readings)
        .groupBy("site_id")
        .agg(
            count("*").alias("weather_days"),
            count("in_ppm").alias("ozone_days"),
            F.max("in_ppm").alias("in_ppm"),
        )
    )
    finding = (
        when(col("sensor_id").isNull(), "no_sensor")
        .when(col("measures_ozone").isNull(), "unknown_sensor")
        .when(~col("measures_ozone"), "not_ozone")
        .when(col("weather_days") == 0, "no_weather")
        .when(col("ozone_days") == 0, "no_overlap")
        .when(~col("in_ppm"), "other_units")
        .otherwise("ok")
    )
    return (
        sites.join(
            sensors.selectExpr("sensor_id", "name <=> 'o3' AS measures_ozone"),
            "sensor_id",
            "left",
        )
        .join(coverage, "site_id", "left")
        .fillna(0, ["weather_days", "ozone_days"])
        .select(
            "site_id",
            "sensor_id",
            finding.alias("finding"),
            "weather_days",
            "ozone_days",
        )
    )


def build_measurement_rules() -> dict[str, dict[str, Column]]:
    """Return predicates that flag rows violating the reports' assumptions, keyed by table and rule name."""
    return {
        "weather": {
            "missing_precip": expr("precip_sum IS NULL"),
            "negative_amount": expr("least(precip_sum, rain_sum, snowfall_sum) < 0"),
            "min_above_max": expr("temp_min_f > temp_max_f"),
        },
        "ozone": {
            "missing_mean": expr("mean_values IS NULL"),
            "negative_mean": expr("mean_values < 0"),
            "min_above_max": expr("minimum_value > maximum_value"),
            "not_ozone_ppm": ~is_ozone_in_ppm().eqNullSafe(True),
        },
        "crashes": {
            "bad_position": ~has_valid_coordinates(),
            "bad_count": expr("(fatals >= 1 AND vehicles >= 1) IS NOT TRUE"),
        },
    }


def validate_measurements(
    tables: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Write each table's invalid rows, with ``broken_rules``, to ``NAME_violations`` and return violation counts."""
    writes, summaries = [], []
    rules_by_table = build_measurement_rules()
    for name, table in tables.items():
        rules = rules_by_table[name]
        labels = [when(violated, rule) for rule, violated in rules.items()]
        invalid_df = table.filter(coalesce(*labels).isNotNull())
        invalid_df = invalid_df.withColumn(
            "broken_rules", array_compact(array(*labels))
        )
        writes.append(
            partial(warehouse.table(f"{name}_violations").replace, invalid_df)
        )

        counts = table.groupBy(col(_KEYS_BY_TABLE[name][0]).alias("owner_id")).agg(
            count("*").alias("total_rows"),
            *(count_if(violated).alias(rule) for rule, violated in rules.items()),
        )
        summaries.append(
            counts.unpivot(["owner_id", "total_rows"], list(rules), "rule", "bad_rows")
            .filter("bad_rows > 0")
            .select(
                lit(name).alias("table_name"),
                "owner_id",
                "rule",
                "bad_rows",
                "total_rows",
            )
        )
    run_concurrently(warehouse.spark, writes)
    return union_all(summaries)
