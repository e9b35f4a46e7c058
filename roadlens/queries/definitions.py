"""DuckDB common table expressions (CTEs) shared by the queries' ``_SQL`` constants."""

SITE_DAYS_CTE = """site_days AS (
    SELECT site_id, date, max(COLUMNS('^temp_|_sum$')) FROM weather WHERE date IS NOT NULL GROUP BY ALL)"""

DATED_CRASHES_CTE = """dated AS (
    SELECT * EXCLUDE (month, day), printf('%d-%s-%s', year, month, day) AS date
    FROM (SELECT DISTINCT * FROM crashes) JOIN (SELECT DISTINCT * FROM case_specifics)
    USING (site_id, state_case, year))"""

WEATHER_DAYS_CTE = f"""{SITE_DAYS_CTE}, {DATED_CRASHES_CTE},
days AS (
    SELECT site_days.*, count(state_case) AS n FROM site_days LEFT JOIN dated USING (site_id, date) GROUP BY ALL)"""

OZONE_READINGS_CTE = """readings AS (
    SELECT sensor_id, datetime AS date, max(mean_values) AS ozone_ppm FROM ozone
    WHERE name = 'o3' AND units = 'ppm' AND datetime IS NOT NULL AND mean_values IS NOT NULL GROUP BY ALL)"""

SITE_OZONE_CTE = f"""{OZONE_READINGS_CTE},
site_ozone AS (SELECT site_id, date, ozone_ppm FROM sites JOIN readings USING (sensor_id))"""

OZONE_DAYS_CTE = f"""{SITE_OZONE_CTE}, {DATED_CRASHES_CTE},
ozone_days AS (
    SELECT site_ozone.*, count(state_case) AS n FROM site_ozone LEFT JOIN dated USING (site_id, date) GROUP BY ALL)"""

CRASH_RATE_AGGREGATES = "count(*) AS days, sum(n)::BIGINT AS crash_count, sum(n) / count(*) AS crashes_per_day"

# The bounds and labels of the precipitation and ozone buckets.
PRECIP_BUCKET = """CASE WHEN precip_sum < 0 THEN NULL WHEN precip_sum = 0 THEN '0mm'
    WHEN precip_sum < 2.5 THEN '0mm-2.5mm' WHEN precip_sum < 10 THEN '2.5mm-10mm'
    WHEN precip_sum < 20 THEN '10mm-20mm' WHEN precip_sum >= 20 THEN '>20mm' END"""
OZONE_BUCKET = """CASE WHEN ozone_ppm < 0.02 THEN '<0.02' WHEN ozone_ppm < 0.04 THEN '0.02-0.04'
    WHEN ozone_ppm >= 0.04 THEN '>0.04' END"""

NEWEST_FIRST = "fetched_at DESC, response_id DESC"


def is_valid_date_sql(expr: str) -> str:
    return rf"(regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND try_cast({expr} AS DATE) IS NOT NULL)"


def distance_km_sql(left: str, right: str) -> str:
    return f"""2 * 6371 * asin(least(1, sqrt(
        sin(radians({right}.latitude - {left}.latitude) / 2) ^ 2
        + sin(radians({right}.longitude - {left}.longitude) / 2) ^ 2
        * cos(radians({left}.latitude)) * cos(radians({right}.latitude)))))"""


def parse_integer_sql(expr: str) -> str:
    return rf"try_cast(regexp_extract({expr}, '^ *([+-]?\d+) *$', 1) AS BIGINT)"


def _parse_decimal_sql(expr: str) -> str:
    number = rf"try_cast(regexp_extract({expr}, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def _parse_responses_sql(table: str) -> str:
    """Return a subquery of distinct responses with ``doc``, the parsed body (null unless it is a JSON object)."""
    return f"""(SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS doc
        FROM (SELECT DISTINCT * FROM {table}))"""


_HTTP_REJECT_CASES = (
    "WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'http_status'"
)
_BODY_REJECT_CASES = f"{_HTTP_REJECT_CASES} WHEN doc IS NULL THEN 'bad_payload'"

WEATHER_CALLS_CTE = f"""weather_calls AS (
    SELECT *, (doc -> '$.daily.time')::VARCHAR[] AS dates,
           (doc -> '$.daily.temperature_2m_max')::DOUBLE[] AS highs,
           (doc -> '$.daily.temperature_2m_min')::DOUBLE[] AS lows,
           (doc -> '$.daily.precipitation_sum')::DOUBLE[] AS precips,
           (doc -> '$.daily.rain_sum')::DOUBLE[] AS rains,
           (doc -> '$.daily.snowfall_sum')::DOUBLE[] AS snows,
           CASE {_BODY_REJECT_CASES} WHEN json_exists(doc, '$.error') THEN 'error_payload'
                WHEN (len(dates) = len(highs) AND len(dates) = len(lows) AND len(dates) = len(precips)
                      AND len(dates) = len(rains) AND len(dates) = len(snows)) IS NOT TRUE THEN 'bad_shape'
           END AS reason
    FROM {_parse_responses_sql("weather_responses")})"""

FETCHED_WEATHER_CTE = f"""{WEATHER_CALLS_CTE},
fetched_weather AS (
    SELECT site_id, unnest(dates) AS date,
           (doc ->> 'latitude')::DOUBLE AS latitude, (doc ->> 'longitude')::DOUBLE AS longitude,
           unnest(highs) AS temp_max_f, unnest(lows) AS temp_min_f, unnest(precips) AS precip_sum,
           unnest(rains) AS rain_sum, unnest(snows) AS snowfall_sum,
           response_id, age, generate_subscripts(dates, 1) AS place
    FROM (SELECT *, rank() OVER (PARTITION BY site_id ORDER BY {NEWEST_FIRST}) AS age
          FROM weather_calls WHERE reason IS NULL)),
new_weather AS (SELECT * EXCLUDE (response_id, age, place) FROM fetched_weather WHERE age = 1)"""

CRASH_CALLS_CTE = f"""crash_calls AS (
    SELECT *, CASE {_BODY_REJECT_CASES}
                   WHEN json_type(doc, '$.Results') IS DISTINCT FROM 'ARRAY' THEN 'bad_shape' END AS reason
    FROM {_parse_responses_sql("crash_responses")})"""

CRASH_COLUMNS = "site_id, state_case, city, county, year, fatals, latitude, longitude, state, vehicles, road_occurred"

FETCHED_CRASHES_CTE = f"""{CRASH_CALLS_CTE},
crash_records AS (
    SELECT * EXCLUDE (doc, body), unnest(json_extract(doc, '$.Results[0][*]')) AS record
    FROM (SELECT *, rank() OVER (PARTITION BY site_id, page ORDER BY {NEWEST_FIRST}) AS age
          FROM crash_calls WHERE reason IS NULL)),
fetched_crashes AS (
    SELECT *, record ->> 'ST_CASE' AS state_case, record ->> 'CITYNAME' AS city, record ->> 'COUNTYNAME' AS county,
           record ->> 'STATENAME' AS state, record ->> 'TWAY_ID' AS road_occurred,
           {parse_integer_sql("record ->> 'CaseYear'")} AS year, {parse_integer_sql("record ->> 'FATALS'")} AS fatals,
           {parse_integer_sql("record ->> 'TOTALVEHICLES'")} AS vehicles,
           {parse_integer_sql("record ->> 'STATE'")} AS state_number, {parse_integer_sql("record ->> 'COUNTY'")} AS county_number,
           {_parse_decimal_sql("record ->> 'LATITUDE'")} AS latitude, {_parse_decimal_sql("record ->> 'LONGITUD'")} AS longitude
    FROM crash_records),
new_crashes AS (SELECT {CRASH_COLUMNS} FROM fetched_crashes WHERE age = 1),
complete_sites AS (
    SELECT site_id FROM crash_calls GROUP BY site_id
    HAVING count(DISTINCT page) = count(DISTINCT page) FILTER (reason IS NULL))"""

DETAIL_CALLS_CTE = f"""detail_calls AS (
    SELECT *, {parse_integer_sql("doc ->> '$.Results[0][0].CrashResultSet.YEAR'")} AS year,
           printf('%02d', {parse_integer_sql("doc ->> '$.Results[0][0].CrashResultSet.MONTH'")}) AS month,
           printf('%02d', {parse_integer_sql("doc ->> '$.Results[0][0].CrashResultSet.DAY'")}) AS day,
           CASE {_BODY_REJECT_CASES} WHEN (doc ->> 'Count') IS DISTINCT FROM '1' THEN 'not_available'
                WHEN year IS NULL OR month IS NULL OR day IS NULL THEN 'bad_shape' END AS reason
    FROM {_parse_responses_sql("detail_responses")}),
answers AS (SELECT * EXCLUDE (doc, body) FROM detail_calls WHERE reason IS NULL)"""

SENSOR_CALLS_CTE = f"""sensor_calls AS (
    SELECT DISTINCT ON (response_id) *, CASE {_HTTP_REJECT_CASES} WHEN results IS NULL THEN 'bad_payload' END AS reason
    FROM sensor_responses),
sensor_pages AS (
    SELECT *, rank() OVER (PARTITION BY sensor_id, page_size, page ORDER BY {NEWEST_FIRST}) AS age
    FROM sensor_calls WHERE reason IS NULL)"""

OZONE_COLUMNS = (
    "sensor_id, datetime, mean_values, minimum_value, maximum_value, name, units"
)

FETCHED_OZONE_CTE = f"""{SENSOR_CALLS_CTE},
fetched_ozone AS (
    SELECT *, left(result.period.datetime_from.local, 10) AS datetime, result.value AS mean_values,
           result.summary.min AS minimum_value, result.summary.max AS maximum_value,
           result.parameter.name AS name, result.parameter.units AS units
    FROM (SELECT * EXCLUDE (results), unnest(results) AS result, generate_subscripts(results, 1) AS place
          FROM sensor_pages)),
new_ozone AS (SELECT {OZONE_COLUMNS} FROM fetched_ozone WHERE age = 1 AND page = 3 AND page_size = 1000),
current_ozone AS (
    SELECT {OZONE_COLUMNS} FROM fetched_ozone WHERE datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id, datetime ORDER BY {NEWEST_FIRST}, place DESC) = 1)"""


def extended_cache_sql(crashes: str) -> str:
    """Return the ``new_details`` CTE for uncached cases in ``crashes``, and ``extended_cache``, its union with the cache."""
    return f"""{DETAIL_CALLS_CTE},
new_details AS (
    SELECT site_id, state_case, year, month, day
    FROM answers
    SEMI JOIN (SELECT site_id, state_case, year AS case_year FROM {crashes}) USING (site_id, state_case, case_year)
    ANTI JOIN case_specifics USING (site_id, state_case)
    QUALIFY row_number() OVER (PARTITION BY site_id, state_case ORDER BY case_year, fetched_at, response_id) = 1),
extended_cache AS (FROM case_specifics UNION ALL FROM new_details)"""


def join_crashes_sql(
    series: str,
    date_column: str,
    crashes: str = "crashes",
    cache: str = "case_specifics",
) -> str:
    """Return a ``FROM`` clause that left-joins a per-site time series to case details and their crashes."""
    return f"""{series}
    LEFT JOIN (SELECT site_id, state_case AS detail_case, printf('%d-%s-%s', year, month, day) AS {date_column} FROM {cache})
        USING (site_id, {date_column})
    LEFT JOIN (SELECT *, state_case AS detail_case FROM {crashes}) USING (site_id, detail_case)"""


def site_readings_sql(ozone: str = "ozone") -> str:
    return f"""(SELECT site_id, datetime, mean_values, minimum_value, maximum_value
        FROM sites JOIN {ozone} USING (sensor_id))
        AS site_readings (site_id, datetime, mean_ozone_ppm, min_ozone_ppm, max_ozone_ppm)"""


_FREQUENCY_AGGREGATES = """count(state_case) AS crash_count, count(*) AS total_days, crash_count / total_days AS crash_freq,
    avg(fatals) AS avg_fatals, avg(vehicles) AS avg_vehicles_involved"""


def precip_frequency_sql(
    weather: str = "weather", crashes: str = "crashes", cache: str = "case_specifics"
) -> str:
    return f"""SELECT site_id, {PRECIP_BUCKET} AS precipitation_buckets, {_FREQUENCY_AGGREGATES}
    FROM {join_crashes_sql(weather, "date", crashes, cache)} GROUP BY 1, 2"""


def ozone_frequency_sql(
    ozone: str = "ozone", crashes: str = "crashes", cache: str = "case_specifics"
) -> str:
    bucket = OZONE_BUCKET.replace("ozone_ppm", "mean_ozone_ppm").replace(
        "0.02-0.04", "0.1-0.04"
    )
    return f"""SELECT site_id, {bucket} AS ozone_buckets, {_FREQUENCY_AGGREGATES}
    FROM {join_crashes_sql(site_readings_sql(ozone), "datetime", crashes, cache)} GROUP BY 1, 2"""
