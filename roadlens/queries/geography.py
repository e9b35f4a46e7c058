"""Geospatial queries for roads, crash hotspots and nearest sensors."""

from pyspark.sql import DataFrame, SparkSession

from roadlens.analytics import facts, places, roads
from roadlens.queries import definitions as sql
from roadlens.queries.inputs import create_scratch_warehouse
from roadlens.sources.dataset import Dataset


def nearest_ozone_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's nearest ozone sensor and flag whether it matches the manually assigned one."""
    dataset = Dataset(spark, data_dir)
    return places.find_nearest_ozone_sensors(dataset.sites, dataset.sensors)


NEAREST_OZONE_SENSOR_SQL = f"""
SELECT site_id, sensors.sensor_id AS nearest_sensor_id,
       if(nearest_sensor_id IS NULL, NULL, {sql.distance_km_sql("sites", "sensors")}) AS distance_km,
       coalesce(sensors.sensor_id = sites.sensor_id, false) AS is_chosen
FROM sites LEFT JOIN sensors ON name = 'o3' AND sensors.latitude IS NOT NULL AND sensors.longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY distance_km, nearest_sensor_id) = 1"""


def crash_nearest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each crash to the ozone reading of the nearest sensor within 25 km that reported that day."""
    dataset = Dataset(spark, data_dir)
    return places.find_nearest_readings(
        dataset.sensors,
        facts.aggregate_sensor_days(dataset.ozone),
        dataset.crashes,
        dataset.case_specifics,
    )


CRASH_NEAREST_READING_SQL = f"""
WITH {sql.DATED_CRASHES_CTE}, {sql.OZONE_READINGS_CTE},
placed AS (SELECT DISTINCT site_id, state_case, date, latitude, longitude FROM dated
           WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)
SELECT placed.*, sensor_id, {sql.distance_km_sql("placed", "sensors")} AS distance_km, ozone_ppm
FROM placed JOIN readings USING (date) JOIN sensors USING (sensor_id)
WHERE sensors.latitude IS NOT NULL AND sensors.longitude IS NOT NULL AND distance_km <= 25
QUALIFY row_number() OVER (PARTITION BY placed ORDER BY distance_km, sensor_id) = 1"""


def crash_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's hotspots and corridors: clusters of adjacent grid cells with several crashes each."""
    return places.find_hotspots(Dataset(spark, data_dir).crashes)


CRASH_HOTSPOT_CLUSTERS_SQL = """
WITH RECURSIVE dense AS (
    SELECT site_id, floor(latitude * 100)::BIGINT AS y, floor(longitude * 100)::BIGINT AS x,
           count(*) AS n, coalesce(sum(fatals), 0) AS deaths
    FROM (SELECT DISTINCT * FROM crashes) WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL HAVING n >= 3),
touching AS (
    SELECT site_id, one.y, one.x, other.y AS next_y, other.x AS next_x
    FROM dense AS one JOIN dense AS other USING (site_id)
    WHERE abs(one.y - other.y) <= 1 AND abs(one.x - other.x) <= 1),
reached AS (
    SELECT site_id, y, x, [y, x] AS origin FROM dense
    UNION
    SELECT site_id, next_y, next_x, origin FROM reached JOIN touching USING (site_id, y, x)
    WHERE origin < [next_y, next_x])
SELECT site_id, least_cell[1] AS lat_cell, least_cell[2] AS lon_cell, count(*) AS cells,
       sum(n)::BIGINT AS crash_count, sum(deaths)::BIGINT AS fatals
FROM dense JOIN (SELECT site_id, y, x, min(origin) AS least_cell FROM reached GROUP BY ALL) USING (site_id, y, x)
GROUP BY ALL"""


def top_wet_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top five roads by crash count on wet days."""
    dataset = Dataset(spark, data_dir)
    dated_crashes = facts.join_crash_dates(
        dataset.crashes, dataset.case_specifics, ["road_occurred"]
    )
    return roads.find_top_wet_roads(
        facts.aggregate_site_days(dataset.weather), dated_crashes
    )


TOP_WET_ROADS_SQL = f"""
WITH {sql.SITE_DAYS_CTE}, {sql.DATED_CRASHES_CTE},
roads AS (
    SELECT site_id, upper(array_to_string(regexp_extract_all(road_occurred, '[^ ]+'), ' ')) AS road,
           count(*) FILTER (precip_sum > 0) AS wet_crashes, count(*) FILTER (precip_sum = 0) AS dry_crashes
    FROM dated JOIN site_days USING (site_id, date) GROUP BY ALL)
SELECT site_id, (row_number() OVER (PARTITION BY site_id ORDER BY wet_crashes DESC, road))::INT AS position,
       road, wet_crashes, dry_crashes
FROM roads WHERE road <> '' AND wet_crashes > 0 QUALIFY position <= 5"""


def approx_distinct_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store mergeable sketches per state and year and use them to estimate the number of distinct roads with a crash."""
    dataset = Dataset(spark, data_dir)
    sketches = (
        create_scratch_warehouse(spark)
        .table("road_sketches")
        .replace(roads.build_road_sketches(dataset.sites, dataset.crashes))
    )
    return roads.estimate_distinct_roads(sketches)


def approx_frequent_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the road names that each account for roughly 0.5% or more of all crashes."""
    return roads.find_frequent_roads(Dataset(spark, data_dir).crashes)
