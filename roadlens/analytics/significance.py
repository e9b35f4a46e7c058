"""Per-site significance tests for the association between crashes and precipitation or ozone."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    dayofweek,
    desc,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from roadlens.functions.dates import year_month
from roadlens.operators.joins import lookup_join
from roadlens.operators.ranks import with_cumulative_weight
from roadlens.session import materialize

MEASURES = ["precip_sum", "ozone_ppm"]
MIN_P_VALUE = 1e-12

_TERMS = 100
_RANKS_PER_RANGE = 100_000


def compute_site_effects(days: DataFrame) -> DataFrame:
    """Test whether exposure on crash days is higher or lower than expected, per site and measure.

    ``days`` holds site-days with crash totals and ozone. Days are compared only within the same month
    and weekday (a time-stratified case-crossover design). ``q_value`` corrects for multiple testing across sites.
    """
    crashes = col("crashes")

    def mean_per_crash(total: Column) -> Column:
        return F.sum(total) / F.sum(crashes)

    strata = (
        days.unpivot(["site_id", "date", "crash_count"], MEASURES, "measure", "value")
        .filter("value >= 0")
        .groupBy("site_id", "measure", year_month("date"), dayofweek("date"))
        .agg(
            F.sum("crash_count").alias("crashes"),
            expr("sum(crash_count * value)").alias("exposure"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            expr("min(value) < max(value)").alias("varies"),
        )
        .filter("crashes > 0 AND varies")
    )
    excess_exposure = F.sum(col("exposure") - crashes * col("mean"))
    test_results = strata.groupBy("site_id", "measure").agg(
        F.sum(crashes).alias("crash_count"),
        mean_per_crash(col("exposure")).alias("observed_mean"),
        mean_per_crash(crashes * col("mean")).alias("expected_mean"),
        coalesce(
            try_divide(excess_exposure, sqrt(F.sum(crashes * col("variance")))),
            lit(0.0),
        ).alias("score"),
    )
    p_value = greatest(two_sided_p_value(col("score")), lit(MIN_P_VALUE))
    return apply_benjamini_hochberg(
        materialize(test_results.withColumn("p_value", p_value).drop("score")),
        "measure",
    )


def two_sided_p_value(score: Column) -> Column:
    """Compute P(|Z| >= |score|) to double precision, using a power series near 0 and a continued fraction otherwise."""
    abs_z = F.abs(score)
    term_indices = sequence(lit(_TERMS), lit(1))
    twice_density = exp(-abs_z * abs_z / 2) * math.sqrt(2 / math.pi)
    power_series = aggregate(
        term_indices, lit(1.0), lambda acc, k: 1 + acc * abs_z * abs_z / (2 * k + 1)
    )
    continued_fraction = aggregate(term_indices, abs_z, lambda acc, k: abs_z + k / acc)
    return when(abs_z < 3, 1 - twice_density * abs_z * power_series).otherwise(
        twice_density / continued_fraction
    )


def apply_benjamini_hochberg(test_results: DataFrame, family: str) -> DataFrame:
    """Add ``q_value``, the minimum false discovery rate at which each ``p_value`` is significant within its family.

    The running minimum over descending p-values is computed within rank ranges and then across them,
    so no single task holds an entire family. ``family`` must be a low-cardinality column.
    """
    p_value_counts = test_results.groupBy(family, "p_value").count()
    rank = col("weight_before") + col("count")
    scaled_df = with_cumulative_weight(
        p_value_counts, ["p_value"], col("count"), [family]
    ).withColumns(
        {
            "scaled": col("p_value") * (col("weight_total") / rank),
            "range": floor(rank / _RANKS_PER_RANGE),
        }
    )
    higher_ranges_window = (
        Window.partitionBy(family)
        .orderBy(desc("range"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    higher_range_minima = (
        scaled_df.groupBy(family, "range")
        .agg(F.min("scaled").alias("least"))
        .select(
            family, "range", F.min("least").over(higher_ranges_window).alias("beyond")
        )
    )
    within_range_min = F.min("scaled").over(
        Window.partitionBy(family, "range").orderBy(desc("p_value"))
    )
    adjusted_df = scaled_df.join(higher_range_minima, [family, "range"]).withColumn(
        "q_value", least(within_range_min, "beyond")
    )
    return lookup_join(
        test_results,
        adjusted_df.select(family, "p_value", "q_value"),
        [family, "p_value"],
    )
