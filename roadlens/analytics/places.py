"""Spatial analyses: nearest-sensor lookups for sites and crashes, and crash hotspot detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit

from roadlens.analytics.facts import join_crash_dates
from roadlens.functions.geo import has_valid_coordinates
from roadlens.operators.components import grid_components
from roadlens.operators.nearest import nearest_join
from roadlens.schemas import CASE_KEY, CASE_YEAR_KEY

COORDINATE_COLUMNS = ["latitude", "longitude"]


def find_nearest_ozone_sensors(sites: DataFrame, sensors: DataFrame) -> DataFrame:
    """Find each site's nearest ozone sensor at any distance and flag whether it is the manually assigned one."""
    candidates = sensors.filter((col("name") == "o3") & has_valid_coordinates())
    nearest = nearest_join(
        sites.select("site_id", *COORDINATE_COLUMNS),
        candidates.select(
            col("sensor_id").alias("nearest_sensor_id"), *COORDINATE_COLUMNS
        ),
        "nearest_sensor_id",
    )
    return sites.join(nearest, "site_id", "left").selectExpr(
        "site_id",
        "nearest_sensor_id",
        "distance_km",
        "(nearest_sensor_id = sensor_id) IS TRUE AS is_chosen",
    )


def find_nearest_readings(
    sensors: DataFrame,
    readings: DataFrame,
    crashes: DataFrame,
    details: DataFrame,
    max_km: float = 25.0,
) -> DataFrame:
    """Join each geolocated, dated crash to the nearest same-day ozone reading, regardless of the sensor's site."""
    geolocated_crashes = crashes.filter(has_valid_coordinates()).select(
        *CASE_YEAR_KEY, *COORDINATE_COLUMNS
    )
    points = join_crash_dates(geolocated_crashes, details, COORDINATE_COLUMNS).select(
        *CASE_KEY, "date", *COORDINATE_COLUMNS
    )
    geolocated_readings = readings.join(
        sensors.filter(has_valid_coordinates()).select(
            "sensor_id", *COORDINATE_COLUMNS
        ),
        "sensor_id",
    )
    nearest = nearest_join(
        points, geolocated_readings, "sensor_id", same=["date"], max_km=max_km
    )
    return nearest.select(*points.columns, "sensor_id", "distance_km", "ozone_ppm")


def find_hotspots(
    crashes: DataFrame, cells_per_degree: int = 100, min_crashes: int = 3
) -> DataFrame:
    """Find each site's clusters of adjacent grid cells with at least ``min_crashes`` distinct crash rows per cell."""
    dense_cells = (
        crashes.filter(has_valid_coordinates())
        .distinct()
        .groupBy(
            "site_id",
            floor(col("latitude") * cells_per_degree).alias("lat_cell"),
            floor(col("longitude") * cells_per_degree).alias("lon_cell"),
        )
        .agg(
            count("*").alias("crash_count"),
            coalesce(F.sum("fatals"), lit(0)).alias("fatals"),
        )
        .filter(col("crash_count") >= min_crashes)
    )
    return grid_components(
        dense_cells, ["site_id"], "lat_cell", "lon_cell", ["crash_count", "fatals"]
    )
