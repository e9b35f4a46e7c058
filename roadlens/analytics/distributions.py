"""Precipitation and crash rate distributions, computed from bounded-size summaries."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    pandas_udf,
    percentile_approx,
    sequence,
    sort_array,
    struct,
)

from roadlens.analytics.facts import with_site_columns
from roadlens.functions import bands
from roadlens.operators.joins import lookup_join
from roadlens.schemas import SITE_DAY_KEY

PERCENTS = (50, 75, 90, 95, 99)
# The relative rank error of the approximate quantiles is below 1 / accuracy.
QUANTILE_ACCURACY = 2000
RESAMPLES_PER_BLOCK = 250


def compute_precipitation_quantiles(
    site_days: DataFrame, sites: DataFrame, dated_crashes: DataFrame
) -> DataFrame:
    """Compute approximate precipitation quantiles per state, over all ``days`` and over ``crashes``."""
    valid_days = with_site_columns(
        site_days.filter(col("precip_sum") >= 0), sites, "state_code"
    )
    columns = ["state_code", "precip_sum"]
    populations = valid_days.select(
        lit("days").alias("population"), *columns
    ).unionByName(
        lookup_join(dated_crashes, valid_days, SITE_DAY_KEY).select(
            lit("crashes").alias("population"), *columns
        )
    )
    quantiles = percentile_approx(
        "precip_sum", [percent / 100 for percent in PERCENTS], QUANTILE_ACCURACY
    )
    return (
        populations.groupBy("state_code", "population")
        .agg(lit(list(PERCENTS)).alias("percent"), quantiles.alias("precip_mm"))
        .select("state_code", "population", inline(arrays_zip("percent", "precip_mm")))
    )


def bootstrap_rates(
    site_days: DataFrame, num_blocks: int = 16, confidence: float = 0.95, seed: int = 0
) -> DataFrame:
    """Compute crashes per day by precipitation bucket, with a percentile bootstrap confidence interval.

    Sampling days with replacement is equivalent to one multinomial draw from the histogram of daily crash
    counts, whose length is at most sqrt(2 * total crashes). The cost of a resample is therefore independent
    of the number of days. Each block of resamples has its own seed, so the result does not depend on
    partitioning.
    """
    histograms = (
        site_days.groupBy(
            bands.PRECIPITATION_BUCKETS.of("precip_sum").alias("bucket"), "crash_count"
        )
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("days"),
            F.sum(col("count") * col("crash_count")).alias("crash_count"),
            sort_array(collect_list(struct("crash_count", "count"))).alias("histogram"),
        )
    )

    @pandas_udf("array<bigint>")
    def resample_totals(
        values: pd.Series, counts: pd.Series, seed_keys: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [_resample(*block) for block in zip(values, counts, seed_keys, strict=True)]
        )

    seed_key = concat_ws("/", lit(seed), "block", "bucket")
    tail_probability = (1 - confidence) / 2
    bounds = (
        (
            expr(f"percentile_disc({quantile}D) WITHIN GROUP (ORDER BY total)")
            / col("days")
        ).alias(name)
        for name, quantile in (
            ("rate_low", tail_probability),
            ("rate_high", 1 - tail_probability),
        )
    )
    return (
        histograms.withColumn("block", explode(sequence(lit(1), lit(num_blocks))))
        .withColumn(
            "total",
            explode(
                resample_totals("histogram.crash_count", "histogram.count", seed_key)
            ),
        )
        .groupBy("bucket", "days", "crash_count")
        .agg((col("crash_count") / col("days")).alias("crashes_per_day"), *bounds)
    )


def _resample(values: np.ndarray, counts: np.ndarray, seed_key: str) -> list[int]:
    """Return the crash totals for one block of bootstrap resamples."""
    rng = np.random.default_rng(zlib.crc32(seed_key.encode()))
    num_days = int(counts.sum())
    return [
        int(rng.multinomial(num_days, counts / num_days) @ values)
        for _ in range(RESAMPLES_PER_BLOCK)
    ]
