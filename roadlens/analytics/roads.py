"""Road-level crash analyses: rankings, distinct counts and frequent roads."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    row_number,
    spark_partition_id,
    trim,
    xxhash64,
)

from roadlens.functions.roads import road_name
from roadlens.operators.joins import lookup_join
from roadlens.schemas import SITE_DAY_KEY

# 2^14 registers take 8 KB and have a relative standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def _with_road_name(crashes: DataFrame) -> DataFrame:
    return crashes.filter(trim("road_occurred") != "").withColumn(
        "road", road_name("road_occurred")
    )


def find_top_wet_roads(
    site_days: DataFrame, dated_crashes: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each site's top roads by wet-day crash count, along with their dry-day crash counts.

    Spark applies the rank limit in every task before the shuffle, so each task emits at most
    ``top_n`` rows per site, even for sites with many roads.
    """
    wet_day_flags = site_days.filter(col("precip_sum") >= 0).select(
        *SITE_DAY_KEY, (col("precip_sum") > 0).alias("is_wet")
    )
    rank_window = Window.partitionBy("site_id").orderBy(desc("wet_crashes"), "road")
    return (
        _with_road_name(lookup_join(dated_crashes, wet_day_flags, SITE_DAY_KEY))
        .groupBy("site_id", "road")
        .agg(
            count_if("is_wet").alias("wet_crashes"),
            count_if(~col("is_wet")).alias("dry_crashes"),
        )
        .filter(col("wet_crashes") > 0)
        .select(
            "site_id",
            row_number().over(rank_window).alias("position"),
            "road",
            "wet_crashes",
            "dry_crashes",
        )
        .filter(col("position") <= top_n)
    )


def build_road_sketches(sites: DataFrame, crashes: DataFrame) -> DataFrame:
    """Count crash rows and build a HyperLogLog ``sketch`` of distinct roads per state and year.

    Roads are identified by site and name. Sketches from separate loads can be combined with a union.
    """
    roads = _with_road_name(crashes.filter(col("year").isNotNull()))
    return (
        roads.select("site_id", "year", xxhash64("site_id", "road").alias("road_hash"))
        .join(sites.select("site_id", "state_code"), "site_id")
        .groupBy("state_code", "year")
        .agg(
            count("*").alias("crash_rows"),
            hll_sketch_agg("road_hash", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_distinct_roads(sketches: DataFrame) -> DataFrame:
    """Estimate distinct roads by state and year, by state and overall, using only ``build_road_sketches`` output."""
    return sketches.rollup("state_code", "year").agg(
        F.sum("crash_rows").alias("crash_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("roads"),
    )


def find_frequent_roads(
    crashes: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find all road names with at least ``min_share`` of crash rows, excluding any below ``min_share - tolerance``.

    Fixed-size frequent-items sketches are built per task and merged in two stages, so the final task
    receives neither the long tail of names nor one sketch per task. The count error is less than
    ``tolerance / 2`` times the total row count.
    """
    share_threshold = min_share - tolerance / 2
    max_items_tracked = math.ceil(8 / tolerance)
    top_k = math.ceil(1 / (min_share - tolerance))
    return (
        _with_road_name(crashes)
        .withColumn("merge_group", spark_partition_id() % 256)
        .groupBy("merge_group")
        .agg(
            count("*").alias("all_rows"),
            expr(f"approx_top_k_accumulate(road, {max_items_tracked})").alias("sketch"),
        )
        # Group by a constant so empty input yields no rows; combining sketches would otherwise fail.
        .groupBy(lit(True))
        .agg(
            F.sum("all_rows").alias("all_rows"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        )
        .select(
            "all_rows",
            inline(expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
                "road", "crash_rows"
            ),
        )
        .filter(col("crash_rows") >= share_threshold * col("all_rows"))
        .drop("all_rows")
    )
