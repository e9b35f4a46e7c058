"""Test the analysis and audit queries on a small synthetic dataset against hand-calculated results.

Site 1 has one crash on 1 March 2022 (a Tuesday), one on the 3rd, one on the 5th and two on the 8th.
"""

from math import sqrt

import pytest

from roadlens import schemas
from roadlens.plans import audits, changes
from roadlens.queries.catalog import get_named_queries
from tests.support import (
    assert_same_rows,
    at,
    crash_body,
    crash_record,
    crash_response,
    crash_row,
    detail_body,
    detail_response,
    make_dataframe,
    ozone_row,
    weather_row,
    write_tables,
)


def march_date(day):
    return f"2022-03-{day:02d}"


SEVERE_CRASH = crash_record("b", FATALS=2, TOTALVEHICLES=3)
FIRST_CRASH_LIST = crash_body(crash_record("a"), SEVERE_CRASH, crash_record("n"))
SECOND_CRASH_LIST = crash_body(
    crash_record("a", FATALS="2"),
    SEVERE_CRASH,
    crash_record("c", FATALS=None),
    crash_record("n", X=0),
)

TABLES = {
    "sites": [(1, 13, 121, 33.8, -84.4, 70), (2, 13, 1, 0.0, 0.0, None)],
    "weather": [
        weather_row(1, march_date(1), 0.0),
        *[weather_row(1, march_date(2), 0.0)] * 2,
        *(
            weather_row(1, march_date(3), precip, low=-0.1, snow=1.0)
            for precip in (1.0, 2.5)
        ),
        weather_row(1, march_date(8), 20.0, low=59.9),
        weather_row(1, march_date(9), None),
        weather_row(9, march_date(1), -1.0, low=80.0),
    ],
    "crashes": [
        *[crash_row(1, "a")] * 2,
        crash_row(1, "b", fatals=2, vehicles=3),
        crash_row(1, "c", fatals=None),
        crash_row(1, "d", fatals=4, vehicles=2),
        crash_row(1, "e"),
        crash_row(1, "g"),
        crash_row(1, "a", 2023),
        crash_row(1, "f", 2023, latitude=99.9999),
    ],
    "case_specifics": [
        *(
            (1, case, 2022, "03", day)
            for case, day in zip("abcdez", ("01", "03", "08", "08", "05", "01"))
        ),
        (1, "f", 2023, "03", "31"),
        (1, "g", 2022, "02", "30"),
        (1, None, None, None, None),
    ],
    "ozone": [
        *(
            ozone_row(70, march_date(day), ppm)
            for day, ppm in ((2, 0.04), (3, 0.05), (8, 0.02), (9, -0.01))
        ),
        ozone_row(70, march_date(5), 40.0, units="ppb"),
    ],
    "crash_responses": [
        crash_response(1, 1, FIRST_CRASH_LIST),
        *[crash_response(2, 1, SECOND_CRASH_LIST, 10)] * 2,
    ],
}

KNOWN_BUCKETS = [
    ("0mm", 2, 1, 0.5, 1),
    ("2.5mm-10mm", 1, 1, 1.0, 1),
    (">20mm", 1, 2, 2.0, 1),
]
EMPTY_MONTHS = [*(f"2022-{month:02d}" for month in range(4, 13)), "2023-01", "2023-02"]

EXPECTED = {
    "crashes_per_day_by_precip": [
        *(
            (*group_key, *row)
            for group_key in (("site", 13, 1), ("state", 13, None), ("all", None, None))
            for row in KNOWN_BUCKETS
        ),
        ("site", 13, 1, None, 1, 0, 0.0, 0),
        ("site", None, 9, None, 1, 0, 0.0, 0),
        ("state", 13, None, None, 1, 0, 0.0, 0),
        ("state", None, None, None, 1, 0, 0.0, 0),
        ("all", None, None, None, 2, 0, 0.0, 0),
    ],
    "crashes_per_day_by_ozone": [
        (1, "<0.02", 1, 0, 0.0, None),
        (1, "0.02-0.04", 1, 2, 2.0, 4.0),
        (1, ">0.04", 2, 1, 0.5, 2.0),
    ],
    "precip_ozone_cross_rates": [
        (">0.04", False, 1, 0, 1.0, 0.0),
        (">0.04", True, 1, 1, 1.0, 1.0),
        ("0.02-0.04", True, 1, 2, 1.0, 2.0),
    ],
    "rain_snow_crash_rates": [
        (13, "dry", 2, 1, 0.5, 1.0, 1.0, 1.0),
        (13, "snow", 1, 1, 1.0, 2.0, 3.0, 2.0),
        (13, "rain", 1, 2, 2.0, 4.0, 1.5, 4.0),
        (13, "unknown", 1, 0, 0.0, None, None, 0.0),
        (None, "unknown", 1, 0, 0.0, None, None, None),
    ],
    "crashes_per_day_by_temperature": [
        (-10, True, 1, 1, 1.0, 2.0, 3.0),
        (50, False, 2, 1, 0.5, 1.0, 1.0),
        (50, True, 1, 2, 2.0, 4.0, 1.5),
    ],
    "ozone_decile_rates": [
        (1, -0.01, -0.01, 1, 0, 0.0),
        (3, 0.02, 0.02, 1, 2, 2.0),
        (6, 0.04, 0.04, 1, 0, 0.0),
        (8, 0.05, 0.05, 1, 1, 1.0),
    ],
    "daily_crash_correlation": [
        (1, "precip_sum", 4, 20 / sqrt(279.6875 * 2)),
        (1, "rain_sum", 4, 20 / sqrt(279.6875 * 2)),
        (1, "snowfall_sum", 5, 0.2 / sqrt(0.8 * 2.8)),
        (1, "temp_max_f", 5, None),
        (1, "temp_min_f", 5, 1.86 / sqrt(2284.812 * 2.8)),
        (1, "ozone", 4, 1.5 / sqrt(21 * 2.75)),
        *(
            (9, measure, 1, None)
            for measure in (
                "precip_sum",
                "rain_sum",
                "snowfall_sum",
                "temp_max_f",
                "temp_min_f",
            )
        ),
    ],
    "pooled_rank_correlation": [
        ("precip_sum", 5, 8 / sqrt(9.5 * 9)),
        ("ozone", 4, 1 / sqrt(5 * 4.5)),
    ],
    "wet_day_rate_ratio": [(13, 1, 2, 1, 2.0, sqrt(1.5))],
    # Only the two Tuesdays form a stratum: 3 crashes, an excess of 10 mm and a variance of 100 per crash.
    "site_effect_significance": [
        (1, "precip_sum", 3, 40 / 3, 10.0, 0.563702861650773, 0.563702861650773)
    ],
    "lagged_precip_rates": [
        *((0, *row[:4]) for row in KNOWN_BUCKETS),
        (0, None, 2, 0, 0.0),
        (1, "0mm", 2, 1, 0.5),
        (1, ">20mm", 1, 0, 0.0),
        (2, "0mm", 1, 1, 1.0),
        (5, "2.5mm-10mm", 1, 2, 2.0),
        (6, "0mm", 1, 2, 2.0),
        (6, "2.5mm-10mm", 1, 0, 0.0),
        (7, "0mm", 2, 2, 1.0),
    ],
    "rain_after_dry_spell": [(0, 1, 2, 2.0, 20.0), (2, 1, 1, 1.0, 2.5)],
    "rolling_crash_counts": [
        (1, march_date(1), 1, 1, 1, 0.0, 1, 1, 0.0),
        (1, march_date(2), 0, 2, 1, 0.0, 2, 1, 0.0),
        (1, march_date(3), 1, 3, 2, 2.5, 3, 2, 2.5),
        (1, march_date(8), 2, 3, 3, 22.5, 4, 4, 22.5),
        (1, march_date(9), 0, 3, 3, 22.5, 5, 4, 22.5),
        (9, march_date(1), 0, 1, 0, 0.0, 1, 0, 0.0),
    ],
    "monthly_crash_trend": [
        (1, "2022-03", 5, 8, None, None),
        *((1, month, 0, 0, None, None) for month in EMPTY_MONTHS),
        (1, "2023-03", 1, 1, 5, -0.8),
    ],
    "ozone_episodes": [(1, march_date(2), march_date(3), 2, 0.05, 1)],
    "crash_latest_ozone": [
        (1, "a", march_date(1), None, None, None),
        (1, "b", march_date(3), march_date(3), 0.05, 0),
        (1, "c", march_date(8), march_date(8), 0.02, 0),
        (1, "d", march_date(8), march_date(8), 0.02, 0),
        (1, "e", march_date(5), march_date(3), 0.05, 2),
        (1, "f", "2023-03-31", march_date(9), -0.01, 387),
    ],
    "ozone_gap_fill": [
        *(
            (70, march_date(day), ppm, 0)
            for day, ppm in ((2, 0.04), (3, 0.05), (8, 0.02), (9, 0.0))
        ),
        *(
            (70, march_date(day), ppm, 4)
            for day, ppm in ((4, 0.044), (5, 0.038), (6, 0.032), (7, 0.026))
        ),
    ],
    "check_primary_key": [
        ("weather", 1, march_date(2), 2, 1),
        ("weather", 1, march_date(3), 2, 2),
        ("crashes", 1, "a", 3, 2),
        ("case_specifics", 1, None, 1, 1),
    ],
    "check_foreign_key": [(1, "z", 2022, "03", "01")],
    "misdated_crashes": [(1, "a", 2023, 2022, 1, False)],
    "crash_match_coverage": [(1, 2022, 7, 7, 6, 5, 4), (1, 2023, 2, 2, 2, 1, 0)],
    "series_gaps": [
        ("weather", 1, march_date(4), march_date(7), 4),
        ("ozone", 70, march_date(4), march_date(4), 1),
        ("ozone", 70, march_date(6), march_date(7), 2),
    ],
    "measurement_validation": [
        ("weather", 1, "missing_precip", 1, 7),
        ("weather", 9, "negative_amount", 1, 1),
        ("weather", 9, "min_above_max", 1, 1),
        ("ozone", 70, "negative_mean", 1, 5),
        ("ozone", 70, "not_ozone_ppm", 1, 5),
        ("crashes", 1, "bad_position", 1, 9),
        ("crashes", 1, "bad_count", 1, 9),
    ],
    "crash_change_feed": [
        (1, 2022, "a", "revised", 1, 2, 1, 1),
        (1, 2022, "n", "added", None, 1, None, 1),
        (1, 2022, "d", "removed", 4, None, 2, None),
        *(
            (1, *key, "removed", 1, None, 1, None)
            for key in ((2022, "e"), (2022, "g"), (2023, "a"), (2023, "f"))
        ),
    ],
    "crash_version_history": [
        (1, 2022, "a", 1, 1, 1, at(0), at(10)),
        (1, 2022, "a", 2, 2, 1, at(10), None),
        (1, 2022, "b", 1, 2, 3, at(0), None),
        (1, 2022, "c", 1, None, 1, at(10), None),
        (1, 2022, "n", 1, 1, 1, at(0), None),
    ],
    "crash_payload_drift": [
        ("FATALS", True, 7, 0, 1, 4),
        ("X", False, 1, 6, 0, 0),
        *(
            (field, True, 7, 0, 0, 0)
            for field in "CaseYear TOTALVEHICLES COUNTY LONGITUD".split()
        ),
        *(
            (name, True, 7, 0, 0, 7)
            for name in "ST_CASE STATENAME COUNTYNAME CITYNAME TWAY_ID STATE LATITUDE".split()
        ),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    assert_same_rows(get_named_queries()[name].run(spark, folder), EXPECTED[name])


def test_sensor_assignment_audit_reports_each_finding_type(spark):
    findings = [
        "ok",
        "other_units",
        "no_overlap",
        "no_weather",
        "not_ozone",
        "unknown_sensor",
        "no_sensor",
    ]
    sites = [(site, 13, 1, 0.0, 0.0, site if site < 6 else None) for site in range(7)]
    sensors = [
        (sensor, "o3" if sensor < 4 else "no2", "ppm", 0.0, 0.0) for sensor in range(5)
    ]
    weather = [
        weather_row(site, march_date(day), 0.0)
        for site in range(7)
        for day in (1, 2)
        if site != 3
    ]
    ozone = [
        ozone_row(0, march_date(1), 0.03),
        ozone_row(2, march_date(1), None),
        ozone_row(2, march_date(3), 0.03),
    ]
    ozone += [
        ozone_row(sensor, march_date(2), 30.0, units="ppb") for sensor in (0, 1, 3)
    ]

    tables = zip(
        (schemas.SITES, schemas.SENSORS, schemas.WEATHER, schemas.OZONE),
        (sites, sensors, weather, ozone),
    )
    audit_df = audits.audit_sensor_assignments(
        *(make_dataframe(spark, *table) for table in tables)
    )

    assert_same_rows(
        audit_df.select("site_id", "finding", "ozone_days"),
        zip(range(7), findings, (2, 1, 0, 0, 0, 0, 0)),
    )


def test_cached_date_is_stale_only_when_latest_response_has_different_date(spark):
    cached_dates = {
        "same": ("01", "08"),
        "unpadded": ("1", "8"),
        "undated": (None, "08"),
        "other": ("1", "9"),
    }
    cache_df = make_dataframe(
        spark,
        schemas.CASE_SPECIFICS,
        [(1, case, 2022, *date) for case, date in cached_dates.items()] * 2,
    )
    responses = [
        detail_response(response_id, 1, case, detail_body(2022, 1, 8))
        for response_id, case in enumerate(cached_dates)
    ]
    responses.append(detail_response(9, 1, "same", detail_body(2022, 5, 5), second=-1))

    conflicts_df = changes.find_stale_cached_dates(
        cache_df, make_dataframe(spark, schemas.DETAIL_RESPONSES, responses)
    )

    assert_same_rows(conflicts_df, [(1, "other", 2022, "2022-1-9", "2022-01-08", 3)])
