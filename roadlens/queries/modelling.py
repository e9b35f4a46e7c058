"""Effect estimation, prediction and clustering queries, tested by brute force or on holdout data."""

from pyspark.sql import DataFrame, SparkSession

from roadlens.analytics import facts
from roadlens.models import climate, poisson, predictions
from roadlens.queries.inputs import (
    load_dated_crashes,
    load_weather_and_ozone_days,
    load_weather_days,
)
from roadlens.sources.dataset import Dataset


def site_adjusted_precip_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each precipitation bucket's crash rate relative to dry days, with a baseline rate per site."""
    return poisson.fit_site_adjusted_bucket_effects(
        load_weather_days(Dataset(spark, data_dir))
    )


def poisson_crash_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Poisson regression of daily crashes on precipitation, snow, temperature, ozone and weekends."""
    return poisson.fit_joint_effects(
        load_weather_and_ozone_days(Dataset(spark, data_dir))
    )


def crash_day_classifier(
    spark: SparkSession, data_dir: str, first_held_back: str = "2022-07-01"
) -> DataFrame:
    """Predict the crash probability of each holdout site-day from weather, calendar and site history features."""
    return predictions.predict_crash_days(
        load_weather_days(Dataset(spark, data_dir)), first_held_back
    )


def crash_severity_classifier(
    spark: SparkSession, data_dir: str, first_held_back_year: int = 2022
) -> DataFrame:
    """Predict each holdout crash's probability of multiple fatalities from vehicle, road, day and weather features."""
    data = Dataset(spark, data_dir)
    site_days = facts.aggregate_site_days(data.weather)
    return predictions.predict_multi_fatal(
        site_days, data.crashes, data.case_specifics, first_held_back_year
    )


def monthly_crash_forecast(
    spark: SparkSession,
    data_dir: str,
    first_month: str = "2021-01",
    last_month: str = "2022-06",
) -> DataFrame:
    """Return forecast and actual crash counts per site for the six months after the training period."""
    return predictions.forecast_months(
        load_dated_crashes(Dataset(spark, data_dir)), first_month, last_month
    )


def ozone_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ozone from weather for holdout site-days and those with no reading."""
    data = Dataset(spark, data_dir)
    return predictions.estimate_ozone(
        facts.aggregate_site_days(data.weather),
        data.sites,
        facts.aggregate_sensor_days(data.ozone),
    )


def site_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's climate features and assign it to one of five clusters."""
    return climate.cluster_sites_by_climate(
        facts.aggregate_site_days(Dataset(spark, data_dir).weather)
    )


def climate_peer_crash_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's crash rate and wet-day risk with those of the other sites in its climate cluster."""
    return climate.compare_with_peers(
        site_climate_clusters(spark, data_dir),
        load_weather_days(Dataset(spark, data_dir)),
    )
