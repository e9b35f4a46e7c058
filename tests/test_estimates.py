"""Compare the approximate queries with exact results computed by brute force."""

from collections import defaultdict

import numpy as np
import pytest

from roadlens.analytics import distributions, roads
from roadlens.queries import definitions as sql
from roadlens.queries import geography, risk
from roadlens.queries.inputs import load_weather_days
from tests.support import collect_sorted_rows, run_sql

ROADS_CTE = """roads AS (
    SELECT *, upper(array_to_string(regexp_extract_all(road_occurred, '[^ ]+'), ' ')) AS road FROM crashes
    WHERE road <> '')"""


@pytest.fixture(params=["sample", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_within_half_a_percentage_point(data):
    exact = run_sql(
        data.folder,
        f"""WITH {sql.WEATHER_DAYS_CTE}
        SELECT state_code, precip_sum, n FROM days LEFT JOIN sites USING (site_id) WHERE precip_sum >= 0""",
    )
    populations = defaultdict(list)
    for state, precip, crashes in collect_sorted_rows(exact):
        for population in ["days"] + ["crashes"] * crashes:
            populations[state, population].append(precip)

    estimates = collect_sorted_rows(
        risk.approx_crash_precip_quantiles(data.spark, data.folder)
    )
    assert len(estimates) == 5 * len(populations)
    for state, population, percentile, precip in estimates:
        values = np.array(populations[state, population])
        assert precip in values
        assert (
            100 * (values < precip).mean() <= percentile + 0.5
            and 100 * (values <= precip).mean() >= percentile - 0.5
        )


def test_distinct_road_counts_are_within_five_percent(data):
    exact = run_sql(
        data.folder,
        f"""WITH {ROADS_CTE} SELECT state_code, year, count(*) AS crash_rows, count(DISTINCT (site_id, road))
        FROM roads JOIN sites USING (site_id) WHERE year IS NOT NULL GROUP BY ROLLUP (state_code, year)""",
    )
    estimates = geography.approx_distinct_roads(data.spark, data.folder)
    for estimate, expected in zip(
        collect_sorted_rows(estimates), collect_sorted_rows(exact), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert abs(estimate[3] - expected[3]) <= max(2, 0.05 * expected[3])


def assert_frequent_road_counts(estimates, exact):
    total = sum(exact.values())
    assert {road for road, count in exact.items() if count >= 0.005 * total} <= set(
        estimates
    )
    for road, count in estimates.items():
        assert (
            exact[road] >= 0.004 * total and abs(count - exact[road]) <= 0.001 * total
        )


def test_frequent_roads_are_all_found(data):
    exact = run_sql(
        data.folder, f"WITH {ROADS_CTE} SELECT road, count(*) FROM roads GROUP BY road"
    )
    assert_frequent_road_counts(
        dict(
            collect_sorted_rows(
                geography.approx_frequent_roads(data.spark, data.folder)
            )
        ),
        dict(collect_sorted_rows(exact)),
    )


def test_frequent_roads_are_found_when_long_tail_exceeds_sketch_capacity(spark):
    road_expr = "CASE WHEN id % 200 = 0 THEN 'JUST IN' WHEN id % 260 = 1 THEN 'JUST OUT' ELSE concat('RD ', id) END"
    crashes = spark.range(200_000, numPartitions=5).selectExpr(
        f"{road_expr} AS road_occurred"
    )
    exact = crashes.groupBy("road_occurred").count()
    assert_frequent_road_counts(
        dict(collect_sorted_rows(roads.find_frequent_roads(crashes))),
        dict(collect_sorted_rows(exact)),
    )


def test_bootstrap_bounds_match_exact_resampling_distribution_and_are_deterministic(
    data,
):
    counts = defaultdict(list)
    for bucket, crashes in collect_sorted_rows(
        run_sql(
            data.folder,
            f"WITH {sql.WEATHER_DAYS_CTE} SELECT {sql.PRECIP_BUCKET}, n FROM days",
        )
    ):
        counts[bucket].append(crashes)

    result = collect_sorted_rows(risk.bootstrap_precip_rates(data.spark, data.folder))
    assert {row[0] for row in result} == set(counts)
    for bucket, days, crash_count, rate, low, high in result:
        assert (days, crash_count, rate) == (
            len(counts[bucket]),
            sum(counts[bucket]),
            sum(counts[bucket]) / days,
        )
        fft_size = days * max(counts[bucket]) + 2
        daily_pmf_fft = np.fft.rfft(np.bincount(counts[bucket]) / days, fft_size)
        cdf = np.cumsum(np.fft.irfft(daily_pmf_fft**days, fft_size))
        quantiles = [
            np.argmax(cdf >= probability) / days
            for probability in (0.005, 0.06, 0.94, 0.995)
        ]
        assert (
            quantiles[0] <= low <= quantiles[1] and quantiles[2] <= high <= quantiles[3]
        )

    assert (
        collect_sorted_rows(
            distributions.bootstrap_rates(load_weather_days(data).repartition(5))
        )
        == result
    )
