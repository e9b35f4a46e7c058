"""Maximum-likelihood Poisson models of daily crash counts per site."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, to_date

from roadlens.functions import bands
from roadlens.functions.dates import is_weekend
from roadlens.models.newton import Derivatives, maximise, sql_double, sum_derivatives
from roadlens.operators.rows import all_not_null, create_local_dataframe
from roadlens.session import cached, materialize

MEASURED_TERMS = ("precip_sum", "snowfall_sum", "temp_max_f", "ozone")
TERMS = (*MEASURED_TERMS, "weekend")


def fit_joint_effects(site_days: DataFrame) -> DataFrame:
    """Estimate weather, ozone and weekend coefficients and standard errors, with each site's log mean as an offset.

    ``site_days`` must include crash totals and ozone. A term that is always zero gets null estimates, as
    do all terms if the likelihood has no unique finite maximum.
    """
    train_df = materialize(
        site_days.withColumnRenamed("ozone_ppm", "ozone")
        .filter(all_not_null(MEASURED_TERMS))
        .select(
            "crash_count",
            avg("crash_count").over(Window.partitionBy("site_id")).alias("site_mean"),
            *MEASURED_TERMS,
            is_weekend(to_date("date")).cast("double").alias("weekend"),
        )
        .filter("site_mean > 0")
    )
    with cached(train_df):
        estimates = _fit_terms(train_df)
    result = [
        (term, *estimates.get(term, (None, None))) for term in ("intercept", *TERMS)
    ]
    return create_local_dataframe(
        site_days.sparkSession,
        result,
        "term string, coefficient double, std_error double",
    )


def _fit_terms(train_df: DataFrame) -> dict[str, tuple[float, float]]:
    """Return each term's coefficient and standard error in its original units.

    Terms are standardised for fitting, so that they are comparable and uncorrelated with the intercept.
    """
    stats = train_df.selectExpr(
        *(
            f"struct(min({term}) AS low, max({term}) AS high, stddev_pop({term}) AS scale, "
            f"sum({term} * crash_count) / sum(crash_count) AS centre) AS {term}"
            for term in TERMS
        )
    ).first()
    terms = [term for term in TERMS if stats[term].low or stats[term].high]
    if stats.weekend.low is None or any(
        stats[term].low == stats[term].high for term in terms
    ):
        return {}

    centres, scales = (
        np.array([stats[term][field] for term in terms])
        for field in ("centre", "scale")
    )
    standardised = [
        f"({term} - {sql_double(stats[term].centre)}) / {sql_double(stats[term].scale)}"
        for term in terms
    ]
    design_df = train_df.selectExpr(
        "*",
        *(f"{expr} AS x{index}" for index, expr in enumerate(["1D", *standardised])),
    )

    def compute_derivatives(coefficients: np.ndarray) -> Derivatives:
        linear_predictor = " + ".join(
            f"{sql_double(value)} * x{index}"
            for index, value in enumerate(coefficients)
        )
        return sum_derivatives(
            design_df.selectExpr(
                "*",
                f"{linear_predictor} AS effect",
                "site_mean * exp(effect) AS expected",
            ),
            likelihood="crash_count * effect - expected",
            gradient=[
                f"(crash_count - expected) * x{index}"
                for index in range(len(coefficients))
            ],
            information=lambda row, column: f"expected * x{row} * x{column}",
        )

    fit = maximise(compute_derivatives, np.zeros(1 + len(terms)))
    if fit is None:
        return {}
    back_transform = np.diag([1.0, *(1 / scales)])
    back_transform[0, 1:] = -centres / scales
    coefficients = back_transform @ fit.coefficients
    std_errors = np.sqrt(np.diag(back_transform @ fit.covariance @ back_transform.T))
    return dict(
        zip(
            ["intercept", *terms],
            zip(coefficients.tolist(), std_errors.tolist(), strict=True),
            strict=True,
        )
    )


def fit_site_adjusted_bucket_effects(site_days: DataFrame) -> DataFrame:
    """Estimate each precipitation bucket's crash rate ratio relative to dry days, with site fixed effects.

    Conditional on a site's total, its crash counts by bucket are multinomial and independent of its base
    rate. The base rates cancel out, so the fit needs one row per site and at most four coefficients.
    """
    labels = bands.PRECIPITATION_BUCKETS.labels
    buckets = range(len(labels))
    site_totals = materialize(
        site_days.withColumn("bucket", bands.PRECIPITATION_BUCKETS.of("precip_sum"))
        .groupBy("site_id")
        .agg(
            *(F.expr(f"count_if(bucket = '{labels[b]}') AS days_{b}") for b in buckets),
            *(
                F.expr(
                    f"sum(if(bucket = '{labels[b]}', crash_count, 0)) AS crashes_{b}"
                )
                for b in buckets
            ),
        )
    )
    overlap_exprs = (
        f"count_if(crashes_{a} > 0 AND days_{b} > 0)" for a in buckets for b in buckets
    )
    day_totals, crash_totals, overlap_counts = site_totals.selectExpr(
        f"array({', '.join(f'sum(days_{b})' for b in buckets)})",
        f"array({', '.join(f'sum(crashes_{b})' for b in buckets)})",
        f"array({', '.join(overlap_exprs)})",
    ).first()

    # Bucket b's rate is finite relative to a's if some site has crashes in a and days in b, directly or
    # transitively through other buckets. A ratio bounded only from above is 0; an unbounded one is null.
    adjacency = np.reshape(overlap_counts, (len(labels), len(labels))) > 0
    reachable = np.linalg.matrix_power(
        adjacency | np.eye(len(labels), dtype=bool), len(labels)
    )
    dry = labels.index(bands.DRY_LABEL)
    ratios = {b: 0.0 for b in buckets if reachable[dry, b] and not reachable[b, dry]}
    ratios |= _fit_rate_ratios(
        site_totals,
        dry,
        [b for b in buckets if b != dry and reachable[dry, b] and reachable[b, dry]],
    )

    result = [
        (labels[b], day_totals[b], crash_totals[b], ratios.get(b))
        for b in buckets
        if day_totals[b]
    ]
    return create_local_dataframe(
        site_days.sparkSession,
        result,
        "bucket string, days bigint, crash_count bigint, rate_ratio double",
    )


def _fit_rate_ratios(
    site_totals: DataFrame, reference_bucket: int, free_buckets: list[int]
) -> dict[int, float]:
    if not free_buckets:
        return {reference_bucket: 1.0}
    total_expr = " + ".join(f"crashes_{b}" for b in (reference_bucket, *free_buckets))
    sites_with_crashes = site_totals.selectExpr("*", f"{total_expr} AS total").filter(
        "total > 0"
    )

    def compute_derivatives(log_ratios: np.ndarray) -> Derivatives:
        log_ratio_sql = dict(
            zip(free_buckets, map(sql_double, log_ratios), strict=True)
        )
        weights = [f"days_{b} * exp({log_ratio_sql[b]})" for b in free_buckets]
        exposure_shares = sites_with_crashes.selectExpr(
            "*",
            f"days_{reference_bucket} + {' + '.join(weights)} AS exposure",
            *(
                f"try_divide({weight}, exposure) AS share{index}"
                for index, weight in enumerate(weights)
            ),
        )
        return sum_derivatives(
            exposure_shares,
            likelihood=" + ".join(
                f"crashes_{b} * {log_ratio_sql[b]}" for b in free_buckets
            )
            + " - total * ln(exposure)",
            gradient=[
                f"crashes_{b} - total * share{index}"
                for index, b in enumerate(free_buckets)
            ],
            information=lambda row, column: f"total * share{row} * ({int(row == column)} - share{column})",
        )

    fit = maximise(compute_derivatives, np.zeros(len(free_buckets)))
    ratios = (
        {}
        if fit is None
        else dict(zip(free_buckets, np.exp(fit.coefficients).tolist(), strict=True))
    )
    return {reference_bucket: 1.0, **ratios}
