"""Correlations between daily crash counts and weather and ozone measures.

``site_days`` has one row per site and day, with crash totals and ozone. Spark's ``corr`` fails on constant
columns, such as the counts of a site with no crashes, so coefficients are computed from covariance and variance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, covar_pop, expr, stddev_pop, when

from roadlens.operators.ranks import with_cumulative_weight
from roadlens.operators.rows import create_local_dataframe, union_all
from roadlens.schemas import WEATHER_MEASURES
from roadlens.session import materialize

RANKED_MEASURES = ("precip_sum", "ozone")


def _unpivot_measures(site_days: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    renamed_df = site_days.withColumnRenamed("ozone_ppm", "ozone")
    return renamed_df.unpivot(
        ["site_id", "crash_count"], list(measures), "measure", "value"
    ).filter("value IS NOT NULL")


def compute_pearson_by_site(site_days: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per site and measure, or null if either variable is constant."""
    return (
        _unpivot_measures(site_days, (*WEATHER_MEASURES, "ozone"))
        .groupBy("site_id", "measure")
        .agg(
            count("*").alias("days"),
            expr(
                "min(value) < max(value) AND min(crash_count) < max(crash_count)"
            ).alias("varies"),
            covar_pop("value", "crash_count").alias("covariance"),
            (stddev_pop("value") * stddev_pop("crash_count")).alias("scale"),
        )
        .select(
            "site_id",
            "measure",
            "days",
            when(col("varies"), _correlation_coefficient()).alias("correlation"),
        )
    )


def compute_pooled_spearman(site_days: DataFrame) -> DataFrame:
    """Compute Spearman correlations for precipitation and ozone, pooled across all sites.

    Days are pre-aggregated by measure value and crash count, collapsing the many dry, crash-free days
    into a single row. Only distinct values are ranked, and ties receive their average rank.
    """
    pair_counts = materialize(
        _unpivot_measures(site_days, RANKED_MEASURES)
        .groupBy("measure", "value", col("crash_count").cast("double").alias("crashes"))
        .agg(count("*").alias("days"))
    )
    marginal_counts = (
        pair_counts.unpivot(["measure", "days"], ["value", "crashes"], "axis", "level")
        .groupBy("measure", "axis", "level")
        .agg(F.sum("days").alias("days"))
    )
    ranks = with_cumulative_weight(
        marginal_counts, ["level"], col("days"), groups=["measure", "axis"]
    )
    for axis in ("value", "crashes"):
        centred_ranks = ranks.filter(col("axis") == axis).selectExpr(
            "measure",
            f"level AS {axis}",
            f"weight_before + (days - weight_total) / 2 AS {axis}_rank",
        )
        pair_counts = pair_counts.join(centred_ranks, ["measure", axis])

    default_rows = create_local_dataframe(
        site_days.sparkSession,
        [(name, 0) for name in RANKED_MEASURES],
        "measure string, days bigint",
    )
    return (
        union_all([pair_counts, default_rows])
        .groupBy("measure")
        .agg(
            F.sum("days").alias("days"),
            expr("sum(days * value_rank * crashes_rank)").alias("covariance"),
            expr(
                "sqrt(sum(days * pow(value_rank, 2)) * sum(days * pow(crashes_rank, 2)))"
            ).alias("scale"),
        )
        .select("measure", "days", _correlation_coefficient().alias("correlation"))
    )


def _correlation_coefficient() -> Column:
    return expr(
        "CASE WHEN scale > 0 THEN greatest(-1D, least(1D, try_divide(covariance, scale))) END"
    )
