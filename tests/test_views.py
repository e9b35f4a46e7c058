"""Test the six views against manually calculated results for an example site."""

import pytest
from roadlens.queries import reports
from tests.support import assert_same_rows


def collect_example_site_rows(query, dataset):
    return [
        tuple(row)[1:]
        for row in query(dataset.spark, dataset.folder).collect()
        if row.site_id == 1
    ]


def test_precipitation_report_counts_joined_rows_and_is_ordered_by_frequency(odd):
    assert collect_example_site_rows(reports.crashes_precip_freq, odd) == [
        ("0mm-2.5mm", 2, 2, 1.0, 2.0, 2.5),
        ("10mm-20mm", 1, 1, 1.0, 1.0, None),
        ("0mm", 2, 3, 2 / 3, 1.5, 1.5),
        (None, 1, 2, 0.5, 2.0, 2.0),
        ("2.5mm-10mm", 1, 3, 1 / 3, 1.0, 3.0),
        (">20mm", 0, 1, 0.0, None, None),
    ]


def test_ozone_report_counts_joined_rows_and_is_ordered_by_frequency(odd):
    assert collect_example_site_rows(reports.crashes_ozone_freq, odd) == [
        (None, 1, 1, 1.0, 1.0, None),
        ("0.1-0.04", 3, 4, 0.75, 5 / 3, 8 / 3),
        ("<0.02", 2, 3, 2 / 3, 1.5, 1.5),
        (">0.04", 1, 2, 0.5, 4.0, 2.0),
    ]


@pytest.mark.parametrize(
    "crash_view, day_view, day_rows",
    [
        (reports.crash_weather, reports.weather_crashes_by_day, 12),
        (reports.crash_ozone, reports.ozone_crashes_by_day, 10),
    ],
)
def test_daily_views_add_only_crash_free_rows_to_crash_views(
    odd, crash_view, day_view, day_rows
):
    assert len(collect_example_site_rows(crash_view, odd)) == 7
    assert len(collect_example_site_rows(day_view, odd)) == day_rows
    crashes_df = crash_view(odd.spark, odd.folder)
    assert_same_rows(
        day_view(odd.spark, odd.folder)
        .filter("state_case IS NOT NULL")
        .select(*crashes_df.columns),
        crashes_df,
    )
