"""Generalised linear models from Spark ML, returned as plain column expressions."""

import math
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    dayofyear,
    exp,
    greatest,
    least,
    lit,
    sin,
)

from roadlens.session import cached

# Features are clipped at this many standard deviations, so that outliers can't dominate a fit or a score.
CLIP_DEVIATIONS = 6.0
# Ridge penalty as an equivalent number of rows: it stabilises small fits and is negligible in large ones.
RIDGE_ROWS = 10.0
MAX_LOG_ODDS = 20.0


def clip(value: Column, limit: float) -> Column:
    return greatest(lit(-limit), least(lit(limit), value))


def seasonal_features(date: Column) -> dict[str, Column]:
    """Encode the day of year as cyclical sine and cosine features, continuous across the year boundary."""
    angle = 2 * math.pi * dayofyear(date) / 365.25
    return {"season_sin": sin(angle), "season_cos": cos(angle)}


def fit_linear_regression(
    train_df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> Column:
    """Fit a least-squares model of ``label_col`` and return a prediction column that is finite for every row."""
    stats = _compute_training_stats(train_df, label_col, feature_cols)
    return _fit_glm(
        train_df,
        label_col,
        feature_cols,
        stats,
        "gaussian",
        lit(stats[label_col].mean or 0.0),
    )


def fit_logistic_regression(
    train_df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    prior: Column | None = None,
) -> Column:
    """Fit a logistic model of the boolean ``label_col`` and return a probability column strictly between 0 and 1.

    ``prior`` gives baseline log-odds, used as the model's offset.
    """
    stats = _compute_training_stats(train_df, label_col, feature_cols)
    num_positives = stats.examples * (stats[label_col].mean or 0.0)
    if prior is None:
        prior = lit(
            math.log((num_positives + 0.5) / (stats.examples - num_positives + 0.5))
        )
    log_odds = _fit_glm(train_df, label_col, feature_cols, stats, "binomial", prior)
    return 1 / (1 + exp(-clip(log_odds, MAX_LOG_ODDS)))


def _compute_training_stats(
    train_df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> Row:
    agg_exprs = (
        f"struct(avg(double({name})) AS mean, stddev_pop(double({name})) AS deviation) AS {name}"
        for name in (label_col, *feature_cols)
    )
    return train_df.selectExpr("count(*) AS examples", *agg_exprs).first()


def _fit_glm(
    train_df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    stats: Row,
    family: str,
    offset: Column,
) -> Column:
    """Fit a GLM and return its linear predictor, or ``offset`` if the label is constant or no feature is usable.

    Null feature values are imputed with the training mean, and constant features are dropped.
    """
    standardised = [
        clip(
            coalesce(
                (col(name).cast("double") - col_stats.mean) / col_stats.deviation,
                lit(0.0),
            ),
            CLIP_DEVIATIONS,
        )
        for name in feature_cols
        if 0 < ((col_stats := stats[name]).deviation or 0) < math.inf
    ]
    if not standardised or not stats[label_col].deviation:
        return offset

    examples = train_df.select(
        array_to_vector(array(*standardised)).alias("features"),
        col(label_col).cast("double").alias("label"),
        offset.alias("offset"),
    )
    penalty = RIDGE_ROWS / stats.examples
    estimator = GeneralizedLinearRegression(
        family=family, offsetCol="offset", regParam=penalty, tol=1e-2
    )
    # Least squares takes a single pass, so only the other families benefit from caching.
    with nullcontext(examples) if family == "gaussian" else cached(examples) as df:
        model = estimator.fit(df)
    weighted_terms = (
        value * float(weight)
        for value, weight in zip(standardised, model.coefficients, strict=True)
    )
    return sum(weighted_terms, offset + model.intercept)
