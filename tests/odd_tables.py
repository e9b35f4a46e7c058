"""Small tables covering the edge cases the jobs must handle. All rows, including malformed bodies, are synthetic.

Site 1 is a worked example with hand-computed view results. ``LARGE_ID`` needs 64 bits and shares its sensor with
site 1; site 3 has no sensor; site 4 lies on the date line and its fetches fail; site 9 is missing from ``SITES``.
"""

import json
from datetime import date, timedelta

from tests.support import (
    UNRELEASED_BODY,
    crash_body,
    crash_record,
    crash_response,
    crash_row,
    detail_body,
    detail_response,
    ozone_row,
    sensor_response,
    sensor_result,
    weather_body,
    weather_response,
    weather_row,
)

LARGE_ID = 2**62 + 1
DAY = 86_400


def march_date(day):
    return f"2022-03-{day:02d}"


SITES = [
    (1, 13, 121, 33.75, -84.5, 70),
    (LARGE_ID, 13, 5, 33.9, -84.5, 70),
    (3, 6, 1, 90.0, 0.0, None),
    (4, 2, 16, 52.0, 179.95, 71),
    (5, 2, 17, -33.75, 95.0, 404),
    (6, 2, 18, 10.0, 10.0, 73),
]

SENSORS = [
    (70, "o3", "ppm", 33.8, -84.5),
    (69, "o3", "ppm", 33.8, -84.5),
    (71, "o3", "ppb", 52.0, -179.95),
    (72, "o3", "ppm", None, -84.5),
    (73, "no2", "ppm", 33.75, -84.5),
    (74, "O3", None, 33.75, -84.5),
    (LARGE_ID, "o3", "ppm", 52.0, 179.0),
]

WEATHER = [
    *(
        weather_row(1, march_date(day), mm)
        for day, mm in enumerate([0.0, 0.0, 0.1, 2.5, 9.9, 10.0, 20.0, None, -1.0], 1)
    ),
    *[weather_row(LARGE_ID, march_date(1), 0.0, low=-0.1)] * 2,
    weather_row(LARGE_ID, march_date(1), 3.0, high=None, low=-20.0),
    weather_row(LARGE_ID, march_date(2), 0.0, high=40.0, low=60.0),
    weather_row(LARGE_ID, march_date(3), 0.0, low=None, snow=None),
    weather_row(LARGE_ID, march_date(4), 30.0, low=-10.0, snow=2.0),
    weather_row(LARGE_ID, march_date(15), 0.0),
    weather_row(LARGE_ID, march_date(17), 1.0),
    weather_row(LARGE_ID, "2021-08-31", 0.0),
    weather_row(LARGE_ID, "2022-08-31", 1.0),
    weather_row(LARGE_ID, "2022-09-01", None, high=None, low=None, snow=None),
    *[weather_row(LARGE_ID, None, 5.0)] * 2,
    weather_row(3, "2024-02-29", 0.0),
    weather_row(4, march_date(1), 1.0),
    weather_row(9, march_date(1), 0.0),
    weather_row(9, march_date(8), 4.0),
    weather_row(9, "2022-07-01", 4.0),
]

OZONE = [
    *(
        ozone_row(70, march_date(day), ppm)
        for day, ppm in enumerate([0.019, -0.001, 0.02, 0.039, 0.04, None], 1)
    ),
    ozone_row(70, march_date(11), 0.055),
    *[ozone_row(71, march_date(1), 0.05)] * 2,
    ozone_row(71, march_date(1), 0.01),
    ozone_row(71, "2022-02-28", 0.04),
    ozone_row(71, march_date(2), 45.0, units="ppb"),
    ozone_row(71, march_date(3), 0.06),
    ozone_row(71, march_date(4), 98.1, units="µg/m³"),
    ozone_row(71, march_date(15), 0.03),
    ozone_row(71, "2019-12-31", 0.03),
    *[ozone_row(71, None, 0.03)] * 2,
    ozone_row(72, march_date(1), 0.03),
    ozone_row(73, march_date(1), 0.03, name="no2"),
    ozone_row(74, march_date(1), 0.03, name=None, units=None),
    (LARGE_ID, march_date(2), 0.03, 0.5, 0.1, "o3", "ppm"),
]

CRASHES = [
    crash_row(1, "130001", vehicles=2),
    crash_row(1, "130002", fatals=2),
    crash_row(1, "130003"),
    crash_row(1, "130003", 2023, fatals=3, vehicles=4),
    crash_row(1, "130004", vehicles=3),
    crash_row(1, "130005", vehicles=None),
    crash_row(1, "130006", fatals=2, vehicles=2),
    crash_row(1, "130007"),
    crash_row(1, "130008", vehicles=2),
    crash_row(1, "130009", fatals=4, vehicles=2),
    *[crash_row(LARGE_ID, "a", road="  côte   rd ")] * 2,
    crash_row(LARGE_ID, "a", fatals=None, vehicles=0, road="CÔTE RD"),
    crash_row(LARGE_ID, "a", 2021, road=" "),
    crash_row(
        LARGE_ID, "a ", road='"Quoted" \\ rd\t', latitude=99.9999, longitude=999.9999
    ),
    crash_row(LARGE_ID, "b", road="x" * 5000, latitude=None),
    crash_row(LARGE_ID, "c", road=None),
    crash_row(LARGE_ID, "d", 1899),
    crash_row(LARGE_ID, "e", 2021, fatals=2),
    crash_row(LARGE_ID, "f", 2023),
    *(
        crash_row(LARGE_ID, case, year)
        for case in ("", "Z", "é", "～", "\U0001f697")
        for year in (2022, 2023)
    ),
    crash_row(LARGE_ID, "no year", None),
    *[crash_row(LARGE_ID, None)] * 2,
    crash_row(3, "1", 2024),
    crash_row(4, "1", latitude=52.0, longitude=180.0),
    crash_row(9, "1"),
    crash_row(9, "2"),
    crash_row(9, "uncached"),
    *(
        crash_row(
            9,
            f"{cell}{letter}",
            2020,
            latitude=cell / 100 + 0.005,
            longitude=-cell / 100,
        )
        for cell in (-1, 0, 2)
        for letter in "xyz"
    ),
]

CASE_SPECIFICS = [
    *(
        (1, f"13000{case}", 2022, "03", f"{day:02d}")
        for case, day in enumerate([1, 1, 3, 4, 6, 8], 1)
    ),
    (1, "130008", 2022, "99", "99"),
    (1, "130009", 2022, "03", "11"),
    (1, "130900", 2022, "03", "04"),
    *[(LARGE_ID, "a", 2022, "03", "01")] * 2,
    (LARGE_ID, "a", 2022, "03", "04"),
    (LARGE_ID, "a", 2022, "3", "1"),
    (LARGE_ID, "a", 2021, "02", "29"),
    (LARGE_ID, "a ", 2022, "03", "04"),
    (LARGE_ID, "b", 2022, "03", "17"),
    (LARGE_ID, "c", 2022, None, "04"),
    (LARGE_ID, "c", 2022, "03", "04\n"),
    (LARGE_ID, "c", 2022, " 3", "٤"),
    (LARGE_ID, "d", 1899, "12", "31"),
    (LARGE_ID, "e", 2021, "02", "28"),
    (LARGE_ID, "f", None, "03", "02"),
    *[(LARGE_ID, "gone", 2022, "03", "02")] * 2,
    (LARGE_ID, "far", 10**12, "01", "01"),
    (LARGE_ID, None, 2022, "03", "03"),
    *[(LARGE_ID, None, None, None, None)] * 2,
    (3, "1", 2024, "02", "29"),
    (4, "1", 2022, "03", "01"),
    (9, "1", 2022, "03", "01"),
    (9, "2", 2022, "03", "08"),
]

_VALID_WEATHER_BODY = weather_body({march_date(1): 0, march_date(16): 1.5})
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "12",
    "<html>Back soon</html>",
    "{'Count': 1}",
    '{"Count": 1',
]

WEATHER_RESPONSES = [
    weather_response(
        1, 1, weather_body({march_date(1): 9.0, march_date(20): 9.0}), second=10
    ),
    *[
        weather_response(
            2,
            1,
            weather_body({march_date(1): 0, march_date(2): 2.5, march_date(16): None}),
            second=10,
        )
    ]
    * 2,
    weather_response(3, 1, _VALID_WEATHER_BODY, second=5),
    weather_response(4, 1, _VALID_WEATHER_BODY, second=20, status=500),
    weather_response(5, 1, None, second=3600, status=None),
    weather_response(
        LARGE_ID,
        LARGE_ID,
        weather_body(
            [*((march_date(16), mm) for mm in (2, 1, 1)), (None, 0)], note={"error": 1}
        ),
    ),
    weather_response(7, 3, weather_body({})),
    weather_response(8, 4, weather_body({march_date(1): 0}, error=None)),
    weather_response(
        9, 4, weather_body({march_date(1): 0}, error=False, reason="Out of range")
    ),
    weather_response(10, 4, weather_body({march_date(1): 0}, daily={"rain_sum": []})),
    weather_response(
        11,
        4,
        weather_body({march_date(1): 0}, daily={"time": None}, reason="Not an error"),
    ),
    weather_response(12, 4, '{"error": true, "reason": "Slow down"}', status=429),
    weather_response(13, 4, "{}"),
    weather_response(14, 4, _VALID_WEATHER_BODY + " trailing"),
    weather_response(15, 4, _VALID_WEATHER_BODY + _VALID_WEATHER_BODY),
    weather_response(16, 4, f"[{_VALID_WEATHER_BODY}]"),
    weather_response(17, 4, _VALID_WEATHER_BODY[:-1]),
    weather_response(18, 5, f"\r\n {_VALID_WEATHER_BODY}\n"),
    weather_response(19, 9, _VALID_WEATHER_BODY),
    *(
        weather_response(20 + index, 4, body)
        for index, body in enumerate(MALFORMED_BODIES)
    ),
]

_EDGE_CASE_NUMBERS = [
    " 2 ",
    "+3",
    "-1",
    "007",
    "1.0",
    "1e1",
    "\t4",
    "4\n",
    "٣",
    "",
    "Unknown",
    "9" * 20,
    None,
]
_EDGE_CASE_COORDINATES = [
    " 3.5e1 ",
    "-.5",
    "5.",
    33,
    "1e999",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "1,5",
    "",
    "+1E-2",
    None,
]

CRASH_RESPONSES = [
    crash_response(
        1,
        1,
        crash_body(
            crash_record("130001", FATALS=1),
            crash_record(130007),
            crash_record("130002"),
        ),
    ),
    crash_response(
        2,
        1,
        crash_body(crash_record("130001", FATALS=None), crash_record("130007")),
        second=10,
    ),
    *[
        crash_response(
            3,
            1,
            crash_body(*[crash_record("130001")] * 2, crash_record("130007")),
            second=10,
        )
    ]
    * 2,
    crash_response(4, 1, crash_body(crash_record("lost")), second=20, status=500),
    crash_response(
        5,
        1,
        json.dumps(
            {"Results": [[crash_record("130010", NEW={})], [crash_record("x")]]}
        ),
        page=2,
    ),
    crash_response(
        LARGE_ID,
        LARGE_ID,
        crash_body(
            *(
                crash_record(f"n{index}", FATALS=number, LATITUDE=coordinate)
                for index, (number, coordinate) in enumerate(
                    zip(_EDGE_CASE_NUMBERS, _EDGE_CASE_COORDINATES, strict=True)
                )
            ),
            crash_record(
                "a", " 2022", TWAY_ID='Cañada "Old" \\ rd\n\U0001f697', st_case="lower"
            ),
            crash_record("a", FATALS=2, TOTALVEHICLES="Unknown"),
            crash_record("elsewhere", STATE=14),
            crash_record("elsewhere", COUNTY="x"),
            crash_record("early", 2021),
            crash_record("last", 2025),
            crash_record("far", 10**12),
            crash_record("é", 2023),
            crash_record(None),
            crash_record("no year", "Unknown"),
            {},
        ),
        second=3 * DAY + 80_000,
    ),
    crash_response(7, 3, '{"Results": []}'),
    crash_response(8, 4, crash_body(crash_record("2"))),
    crash_response(9, 4, '{"Results": null}', page=2),
    crash_response(10, 4, '{"error": true, "reason": "Busy"}', page=2),
    crash_response(11, 5, '{"Results": [[]]}'),
    *(
        crash_response(20 + index, 6, body)
        for index, body in enumerate(MALFORMED_BODIES)
    ),
]

DETAIL_RESPONSES = [
    detail_response(1, 1, "130007", UNRELEASED_BODY),
    *[detail_response(3, 1, "130007", detail_body("2022", "3", 2), second=10)] * 2,
    detail_response(2, 1, "130007", detail_body(2022, 3, 5), second=12.999999),
    detail_response(4, 1, "130007", None, second=15.999999, status=None),
    detail_response(5, 1, "130001", detail_body(2022, 3, 7), second=DAY),
    detail_response(6, 1, "130001", detail_body(2022, 3, 8), second=DAY + 0.000001),
    detail_response(7, 1, "130010", detail_body(2022, "+03", " 16 "), second=75.999999),
    detail_response(8, 1, "130010", detail_body(2022, 3, 16), second=136),
    detail_response(9, 1, "130002", detail_body(2022, 3, 1), second=-0.5),
    detail_response(
        10, LARGE_ID, "é", detail_body(2023, 99, 123), second=4 * DAY, year=2023
    ),
    detail_response(11, LARGE_ID, "é", detail_body(2021, 0, -1), second=4 * DAY + 59),
    detail_response(
        12, LARGE_ID, "Z", detail_body(2022, 3, 1, count=2), second=4 * DAY + 60.5
    ),
    detail_response(
        13, LARGE_ID, "Z", detail_body(2022, 3, "Unknown"), second=4 * DAY + 60.5
    ),
    detail_response(14, LARGE_ID, "Z", '{"Count": 1, "Results": [[]]}', year=2023),
    detail_response(15, LARGE_ID, "Z", UNRELEASED_BODY, year=2023),
    detail_response(16, LARGE_ID, "", UNRELEASED_BODY, second=3600),
    detail_response(17, LARGE_ID, "", UNRELEASED_BODY, second=7200, status=503),
    detail_response(18, LARGE_ID, "", detail_body(2020, 3, 1), year=2020),
    detail_response(19, LARGE_ID, "～", detail_body(2022, 3, 1, count=None)),
    detail_response(20, LARGE_ID, "～", detail_body(2022, 3, 1), status=429),
    detail_response(LARGE_ID, 9, "uncached", detail_body(2022, 7, 1)),
    *(
        detail_response(30 + index, 4, "2", body, second=index)
        for index, body in enumerate(MALFORMED_BODIES)
    ),
]

_LONG_HISTORY = [
    sensor_result(date(2016, 1, 1) + timedelta(days), days % 60 / 1000)
    for days in range(3005)
]
_BLANK_RESULT = {"value": 0.05, "period": None, "summary": None, "parameter": None}

SENSOR_RESPONSES = [
    sensor_response(
        1, 70, [sensor_result(march_date(15), 0.07), sensor_result("2022-04-01", 0.05)]
    ),
    *[
        sensor_response(
            2,
            70,
            [
                sensor_result(march_date(1), 0.04, time="23:00:00-05:00"),
                sensor_result(march_date(14), 0.03),
                sensor_result(march_date(15), 0.06),
                sensor_result(march_date(15), 0.01),
                sensor_result("2022-04-01", None),
                sensor_result("2023-03-15", 41.0, units="ppb"),
                sensor_result("2023-03-16", 0.02),
                _BLANK_RESULT,
                None,
            ],
        )
    ]
    * 2,
    sensor_response(3, 70, [sensor_result(march_date(15), 0.09)], second=9, status=500),
    sensor_response(4, 70, [], page=4),
    sensor_response(5, 71, None),
    sensor_response(6, 71, [sensor_result(march_date(15), 0.02)], size=500),
    sensor_response(7, 404, []),
    sensor_response(8, 73, None, status=None),
    *(
        sensor_response(
            10 + page, LARGE_ID, _LONG_HISTORY[900 * page :][:1000], page=page + 1
        )
        for page in range(4)
    ),
]

TABLES = {
    "sites": SITES,
    "sensors": SENSORS,
    "weather": WEATHER,
    "crashes": CRASHES,
    "case_specifics": CASE_SPECIFICS,
    "ozone": OZONE,
    "weather_responses": WEATHER_RESPONSES,
    "crash_responses": CRASH_RESPONSES,
    "detail_responses": DETAIL_RESPONSES,
    "sensor_responses": SENSOR_RESPONSES,
}
