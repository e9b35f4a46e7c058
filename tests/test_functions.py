import json
import random

import pytest
from pyspark.sql.functions import col, lit

from roadlens.functions import bands, dates, geo, payloads, roads
from roadlens.operators.rows import create_local_dataframe
from tests.support import at


@pytest.fixture
def evaluate(spark):
    """Provide a helper that applies a column function to values and returns an input-to-result dictionary."""

    def apply(function, data_type, values):
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return dict(df.select("value", function(col("value"))).collect())

    return apply


def test_precipitation_buckets_include_their_lower_bounds(evaluate):
    expected = {
        -0.1: None,
        0.0: "0mm",
        1e-9: "0mm-2.5mm",
        2.5: "2.5mm-10mm",
        9.999: "2.5mm-10mm",
        10.0: "10mm-20mm",
        20.0: ">20mm",
        None: None,
    }
    assert (
        evaluate(lambda _: bands.PRECIPITATION_BUCKETS.of("value"), "double", expected)
        == expected
    )


@pytest.mark.parametrize(
    "ozone, middle",
    [(bands.OZONE_BUCKETS, "0.02-0.04"), (bands.OZONE_VIEW_BUCKETS, "0.1-0.04")],
)
def test_ozone_buckets_include_their_lower_bounds(evaluate, ozone, middle):
    expected = {
        -0.001: "<0.02",
        0.0199: "<0.02",
        0.02: middle,
        0.0399: middle,
        0.04: ">0.04",
        None: None,
    }
    assert evaluate(lambda _: ozone.of("value"), "double", expected) == expected


def test_bucket_lower_bound_rounds_negative_values_down(evaluate):
    expected = {
        -10.0: -10,
        -0.1: -10,
        -5e-324: -10,
        0.0: 0,
        29.999999999999996: 20,
        30.0: 30,
    }
    assert (
        evaluate(lambda value: bands.bucket_lower_bound(value, 10), "double", expected)
        == expected
    )


def test_two_digits_pads_without_truncating(evaluate):
    expected = {0: "00", 3: "03", 12: "12", 123: "123", -1: "-1", None: None}
    assert evaluate(dates.two_digits, "bigint", expected) == expected


def test_only_zero_padded_calendar_dates_are_valid(evaluate):
    invalid_dates = [
        "2023-02-29",
        "2022-3-1",
        "2022-99-99",
        "2022-03-01 ",
        "2022-03-01\n",
        "2022-03",
        "",
        None,
    ]
    expected = {"2024-02-29": True} | dict.fromkeys(invalid_dates, False)
    assert evaluate(dates.is_real_day, "string", expected) == expected


def test_years_before_clamps_leap_day_to_february_28(evaluate):
    expected = {
        "2025-03-15": "2022-03-15",
        "2024-02-29": "2021-02-28",
        "2023-02-28": "2020-02-28",
    }
    assert (
        evaluate(lambda day: dates.years_before(day, 3), "string", expected) == expected
    )


def test_epoch_day_and_month_index_round_trip(evaluate):
    days = ["0987-01-01", "1582-10-10", "1969-12-31", "2024-02-29", "9999-12-31"]
    assert evaluate(
        lambda day: dates.format_epoch_day(dates.epoch_day(day)), "string", days
    ) == {day: day for day in days}
    months = evaluate(
        lambda day: dates.format_month_index(dates.month_index(day)), "string", days
    )
    assert months == {day: day[:7] for day in days}


def test_hour_start_preserves_hour_in_session_dst_gap(evaluate):
    assert evaluate(dates.hour_start, "timestamp_ntz", [at(3600)]) == {
        at(3600): at(1800)
    }


def test_read_integer_accepts_ascii_digits_with_sign_and_surrounding_spaces(evaluate):
    invalid_values = [
        "",
        " ",
        "1.0",
        "1e3",
        "\t1",
        "1\n",
        "1 2",
        "٣",
        "Unknown",
        str(2**63),
        None,
    ]
    expected = {
        " 7 ": 7,
        "+03": 3,
        "-2": -2,
        str(2**63 - 1): 2**63 - 1,
    } | dict.fromkeys(invalid_values)
    assert evaluate(payloads.read_integer, "string", expected) == expected


def test_read_decimal_accepts_only_finite_decimal_or_scientific_notation(evaluate):
    invalid_values = [
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "1f",
        "0x1p3",
        ".",
        "1,5",
        "",
        None,
    ]
    expected = {" -84.5 ": -84.5, ".5": 0.5, "5.": 5.0, "+1E-2": 0.01} | dict.fromkeys(
        invalid_values
    )
    assert evaluate(payloads.read_decimal, "string", expected) == expected


def test_parse_json_object_accepts_same_inputs_as_strict_parser(evaluate):
    # Fuzz a synthetic payload with truncations and random mutations.
    valid_body = '{"Count": 1, "note": {"a": [true, "b\\"c"]}, "Results": [[{"DAY": "3", "YEAR": 2022}], []]}'
    rng = random.Random(7)
    bodies = {
        valid_body,
        f" {valid_body}\n",
        valid_body + valid_body,
        f"{valid_body},{valid_body}",
        f"[{valid_body}]",
        valid_body + "]",
        '{"Count": NaN}',
    }
    bodies |= {
        valid_body + ',{"_end_of_body":true}]} junk',
        '{"_end_of_body": "x"}',
        f'{valid_body}],"items":[{valid_body}',
    }
    bodies |= {valid_body[:length] for length in range(len(valid_body))}
    for _ in range(3000):
        position = rng.randrange(len(valid_body) + 1)
        bodies.add(
            valid_body[:position]
            + rng.choice(["", *"{}[],:\"' 1x\t"])
            + valid_body[position + rng.randrange(3) :]
        )

    def is_object(body):
        try:
            return isinstance(json.loads(body, parse_constant=int), dict)
        except ValueError:
            return False

    fields = "Count bigint, Results array<array<struct<DAY: string, YEAR: string>>>"
    accepted = evaluate(
        lambda body: payloads.parse_json_object(body, fields).isNotNull(),
        "string",
        bodies,
    )
    assert [body for body in bodies if accepted[body] != is_object(body)] == []


def test_road_name_normalizes_only_case_and_extra_spaces(evaluate):
    long_name = "a" * 9000
    blank_names = dict.fromkeys(["  ", "", None])
    expected = {
        "  côte   rd ": "CÔTE RD",
        "a\t b": "A\t B",
        long_name: long_name.upper(),
    } | blank_names
    assert evaluate(roads.road_name, "string", expected) == expected


def test_great_circle_distance_crosses_the_date_line(evaluate):
    expected = {-179.5: 111.19493, -0.5: 20015.087}
    distances = evaluate(
        lambda lon: geo.haversine_km(lit(0), lit(179.5), lit(0), lon),
        "double",
        expected,
    )
    assert distances == pytest.approx(expected)
