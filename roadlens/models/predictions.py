"""Predictive models evaluated on a holdout set. Each returns the holdout rows with actual and predicted values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    log,
    log1p,
    struct,
    to_date,
    weekday,
    when,
)

from roadlens.analytics.facts import aggregate_monthly_crashes, with_ozone
from roadlens.functions.dates import case_date, is_weekend, format_month_index
from roadlens.functions.roads import is_numbered_route
from roadlens.models.linear import (
    fit_logistic_regression,
    fit_linear_regression,
    seasonal_features,
)
from roadlens.operators.joins import lookup_join
from roadlens.schemas import CASE_YEAR_KEY, SITE_DAY_KEY
from roadlens.session import materialize

# Smoothing prior: seasonality and yearly trend get full weight only when monthly crash counts are well above this.
PATTERN_PRIOR_CRASHES = 50


def _day_features() -> dict[str, Column]:
    """Build calendar and weather feature expressions. Tolerates an invalid ``date``."""
    day = col("date").try_cast("date")
    precip = when(col("precip_sum") >= 0, col("precip_sum"))
    return {
        "is_wet": precip > 0,
        "log_precip": log1p(precip),
        "has_snow": col("snowfall_sum") > 0,
        "day_high": col("temp_max_f"),
        "day_low": col("temp_min_f"),
        "is_friday": weekday(day) == 4,
        "is_weekend": is_weekend(day),
        "is_sunday": weekday(day) == 6,
        **seasonal_features(day),
    }


def predict_crash_days(days: DataFrame, holdout_start_date: str) -> DataFrame:
    """Predict the probability of at least one crash for each site-day on or after ``holdout_start_date``.

    The model is trained on earlier days. Each site's crash-day rate sets its baseline odds, which weather and
    calendar features adjust.
    """
    is_training = col("date") < holdout_start_date
    had_crash = col("crash_count") > 0
    site_window = Window.partitionBy("site_id")
    features = _day_features()
    features_df = materialize(
        days.withColumns(features).select(
            *SITE_DAY_KEY,
            *features,
            had_crash.alias("had_crash"),
            count_if(is_training).over(site_window).alias("site_days"),
            count_if(is_training & had_crash)
            .over(site_window)
            .alias("site_crash_days"),
        )
    )
    train_df = features_df.filter(is_training)
    probability = fit_logistic_regression(
        train_df, "had_crash", list(features), prior=_site_log_odds(train_df)
    )
    return features_df.filter(~is_training).select(
        *SITE_DAY_KEY, "had_crash", probability.alias("probability")
    )


def _site_log_odds(train_df: DataFrame) -> Column:
    """Return the log-odds of each site's crash-day rate, with empirical Bayes shrinkage towards the overall rate.

    The lower the variance between sites, the stronger the shrinkage.
    """
    stats = train_df.selectExpr(
        "(count_if(had_crash) + 0.5D) / (count(*) + 1) AS share",
        "coalesce(var_pop(site_crash_days / site_days), 0D) AS spread",
        "coalesce(avg(1 / site_days), 0D) AS sites_per_day",
    ).first()
    bernoulli_variance = stats.share * (1 - stats.share)
    between_site_variance = max(
        stats.spread - bernoulli_variance * stats.sites_per_day, 1e-9
    )
    prior_days = max(bernoulli_variance / between_site_variance, 1.0)
    smoothed_rate = (col("site_crash_days") + prior_days * stats.share) / (
        col("site_days") + prior_days
    )
    return log(smoothed_rate / (1 - smoothed_rate))


def predict_multi_fatal(
    site_days: DataFrame,
    crashes: DataFrame,
    details: DataFrame,
    holdout_start_year: int,
) -> DataFrame:
    """Predict the probability of multiple fatalities for each crash in or after ``holdout_start_year``.

    The model is trained on earlier years. Only crashes with a detail record for the same year are included,
    though that record's date may be invalid.
    """
    dates = details.groupBy(*CASE_YEAR_KEY).agg(
        F.min(case_date().try_cast("date")).cast("string").alias("date")
    )
    examples = (
        crashes.filter(col("fatals").isNotNull())
        .groupBy(*CASE_YEAR_KEY)
        .agg(
            (F.max("fatals") >= 2).alias("multi_fatal"),
            F.max(when(col("vehicles") >= 1, col("vehicles"))).alias("vehicles"),
            bool_or(is_numbered_route(col("road_occurred"))).alias("on_route"),
        )
        .join(dates, CASE_YEAR_KEY)
    )
    # Threshold indicators allow a nonlinear effect of vehicle count and keep outliers from dominating the fit.
    features = {
        f"vehicles_from_{count}": col("vehicles") >= count for count in (2, 3, 4, 5, 8)
    } | _day_features()
    features_df = materialize(
        lookup_join(examples, site_days, SITE_DAY_KEY, "left").withColumns(features)
    )
    is_training = col("year") < holdout_start_year
    probability = fit_logistic_regression(
        features_df.filter(is_training), "multi_fatal", ["on_route", *features]
    )
    return features_df.filter(~is_training).select(
        *CASE_YEAR_KEY, "multi_fatal", probability.alias("probability")
    )


def estimate_ozone(
    site_days: DataFrame,
    sites: DataFrame,
    readings: DataFrame,
    holdout_interval: int = 5,
) -> DataFrame:
    """Estimate ozone from weather, season and location for every site-day without a reading.

    Days of the month that are multiples of ``holdout_interval`` are held out and also estimated, to measure error.
    """
    coordinate_columns = ["latitude", "longitude"]
    features = _day_features()
    features_df = materialize(
        with_ozone(site_days, sites, readings, *coordinate_columns).withColumns(
            features
        )
    )
    is_training = col("ozone_ppm").isNotNull() & (
        F.day(to_date("date")) % holdout_interval != 0
    )
    estimate = fit_linear_regression(
        features_df.filter(is_training), "ozone_ppm", [*features, *coordinate_columns]
    )
    return features_df.filter(~is_training).select(
        *SITE_DAY_KEY, "ozone_ppm", estimate.alias("estimate_ppm")
    )


def forecast_months(
    crashes: DataFrame, first_month: str, last_month: str, horizon: int = 6
) -> DataFrame:
    """Forecast each site's crash counts for the ``horizon`` months after ``last_month``.

    Training covers ``first_month`` to ``last_month``, both given as ``YYYY-MM``. A single site has too few
    crashes to estimate seasonality, so the forecast is top-down: the total across sites is forecast and then
    allocated in proportion to each site's training crash count.
    """
    start, end = (
        int(month[:4]) * 12 + int(month[5:]) - 1 for month in (first_month, last_month)
    )
    if end - start < 11 or not 1 <= horizon <= 12:
        raise ValueError(
            "Forecasts need at least twelve training months and reach one to twelve months ahead."
        )
    monthly = materialize(
        aggregate_monthly_crashes(crashes).filter(
            col("month").between(start, end + horizon)
        )
    )
    is_training = col("month") <= end
    monthly_totals = dict(
        monthly.filter(is_training).groupBy("month").sum("crash_count").collect()
    )
    factors = _compute_seasonal_factors(
        [monthly_totals.get(month, 0) for month in range(start, end + 1)], horizon
    )

    def sum_crashes_if(condition: Column) -> Column:
        return F.sum(when(condition, col("crash_count")).otherwise(0))

    forecasts = (
        struct(
            format_month_index(lit(month)).alias("year_month"),
            sum_crashes_if(col("month") == month).alias("crash_count"),
            (sum_crashes_if(is_training) / (end - start + 1) * factor).alias(
                "forecast"
            ),
        )
        for month, factor in enumerate(factors, start=end + 1)
    )
    per_site = monthly.groupBy("site_id").agg(
        bool_or(is_training).alias("known"), array(*forecasts).alias("outlook")
    )
    return per_site.filter("known").select("site_id", inline("outlook"))


def _compute_seasonal_factors(totals: list[int], horizon: int) -> list[float]:
    """Return each forecast month's multiplier of the training mean.

    The multiplier is the smoothed level of the same month a year earlier, times the year-over-year ratio.
    """
    mean = sum(totals) / len(totals)
    prior = PATTERN_PRIOR_CRASHES + mean / 10
    smoothed = [(total + prior) / (mean + prior) for total in totals]
    yoy_ratio = sum(smoothed[12:]) / sum(smoothed[:-12]) if len(smoothed) > 12 else 1.0
    return [level * yoy_ratio for level in smoothed[-12:][:horizon]]
