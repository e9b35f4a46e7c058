"""Test fitted effects against reference implementations and predictions against holdout data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from roadlens.analytics import facts
from roadlens.models import climate, newton, poisson, predictions
from roadlens.operators.rows import create_local_dataframe
from roadlens.queries import definitions as sql
from roadlens.queries import modelling
from roadlens.queries.inputs import load_dated_crashes, load_weather_days
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def table(data, query):
    return run_sql(data.folder, query).to_pandas()


def test_joint_effects_match_numpy_reference(sample):
    days_pdf = table(
        sample,
        f"""WITH {sql.WEATHER_DAYS_CTE}, {sql.SITE_OZONE_CTE}
        SELECT n, avg(n) OVER (PARTITION BY site_id) AS site_mean, 1 AS intercept, precip_sum, snowfall_sum, temp_max_f,
               ozone_ppm AS ozone, isodow(date::DATE) > 5 AS weekend
        FROM days JOIN site_ozone USING (site_id, date) WHERE precip_sum + snowfall_sum + temp_max_f IS NOT NULL
        QUALIFY site_mean > 0""",
    )
    design_matrix = days_pdf.iloc[:, 2:].to_numpy(float)
    coefficients = np.zeros(6)
    for _ in range(50):
        expected_counts = days_pdf.site_mean.to_numpy() * np.exp(
            design_matrix @ coefficients
        )
        covariance = np.linalg.inv(design_matrix.T * expected_counts @ design_matrix)
        coefficients += (
            covariance @ design_matrix.T @ (days_pdf.n.to_numpy() - expected_counts)
        )

    fitted = modelling.poisson_crash_model(sample.spark, sample.folder).toPandas()
    fitted = fitted.set_index("term").loc[days_pdf.columns[2:]]
    assert fitted.coefficient.to_numpy() == pytest.approx(coefficients, rel=1e-8)
    assert fitted.std_error.to_numpy() == pytest.approx(
        np.sqrt(np.diag(covariance)), rel=1e-7
    )


@pytest.mark.parametrize(
    "snowfall, unfitted",
    [
        ("id % 5", set()),
        ("if(id = 0, 1e6, id % 5)", set()),
        ("0", {"snowfall_sum"}),
        ("2", None),
        ("3 * precip_sum + 1", None),
        ("if(crash_count = 0, id % 5, 0)", None),
        ("precip_sum + if(crash_count = 0, id % 5, 0)", None),
    ],
    ids=[
        "ordinary",
        "outlier",
        "always zero",
        "constant",
        "collinear",
        "only without crashes",
        "separated jointly",
    ],
)
def test_joint_effects_are_null_when_not_estimable(spark, snowfall, unfitted):
    days_df = spark.range(120, numPartitions=1).selectExpr(
        "id % 2 AS site_id",
        "string(DATE '2022-01-01' + int(id)) AS date",
        "id % 3 AS crash_count",
        "double(id % 11) AS precip_sum",
        "double(50 + id % 13) AS temp_max_f",
        "id % 17 / 300 AS ozone_ppm",
        f"double({snowfall}) AS snowfall_sum",
    )
    result = poisson.fit_joint_effects(days_df).collect()
    null_terms = {
        row.term for row in result if row.coefficient is None and row.std_error is None
    }
    assert null_terms == (
        {row.term for row in result} if unfitted is None else unfitted
    )


def test_bucket_effects_match_iterative_proportional_fitting(sample):
    days_pdf = table(
        sample,
        f"WITH {sql.WEATHER_DAYS_CTE} SELECT site_id, {sql.PRECIP_BUCKET} AS bucket, n FROM days",
    )
    exposure, crashes = (
        days_pdf.pivot_table("n", "site_id", "bucket", agg, fill_value=0)
        for agg in ("count", "sum")
    )
    ratios = pd.Series(1.0, exposure.columns)
    for _ in range(200):
        ratios = crashes.sum() / (
            exposure.T @ (crashes.sum(axis=1) / (exposure @ ratios))
        )
    expected = [
        (b, exposure[b].sum(), crashes[b].sum(), float(ratios[b] / ratios["0mm"]))
        for b in exposure.columns
    ]
    assert_same_rows(
        modelling.site_adjusted_precip_effects(sample.spark, sample.folder), expected
    )


@pytest.mark.parametrize(
    "days, expected",
    [
        (
            [(1, 0, 1), (1, 1, 2), (2, 1, 1), (2, 5, 300)],
            {"0mm": 1, "0mm-2.5mm": 2, "2.5mm-10mm": 600},
        ),
        (
            [(1, 0, 2), (1, 1, 0), (1, 5, 1), (1, -1, 9)],
            {"0mm": 1, "0mm-2.5mm": 0, "2.5mm-10mm": 0.5},
        ),
        (
            [(1, 0, 0), (1, 1, 3), (1, 5, 0)],
            {"0mm": 1, "0mm-2.5mm": None, "2.5mm-10mm": None},
        ),
        (
            [(1, 0, 1), (2, 1, 1), (3, 0, 0), (3, 5, 0)],
            {"0mm": 1, "0mm-2.5mm": None, "2.5mm-10mm": None},
        ),
        ([(1, 1, 1), (1, 5, 1)], {"0mm-2.5mm": None, "2.5mm-10mm": None}),
    ],
    ids=[
        "linked through a chain",
        "no crashes",
        "infinite",
        "never compared",
        "no dry days",
    ],
)
def test_bucket_effects_edge_cases(spark, days, expected):
    days_df = create_local_dataframe(
        spark, days, "site_id bigint, precip_sum double, crash_count bigint"
    )
    ratios_df = poisson.fit_site_adjusted_bucket_effects(days_df).select(
        "bucket", "rate_ratio"
    )
    assert dict(ratios_df.collect()) == pytest.approx(expected)


def log_loss(labels, probability):
    return -np.mean(np.log(np.where(labels, probability, 1 - probability)))


def test_crash_day_classifier_beats_base_rate_without_label_leakage(data):
    days_pdf = table(
        data,
        f"WITH {sql.WEATHER_DAYS_CTE} SELECT site_id, date, n > 0 AS had_crash FROM days",
    )
    result = modelling.crash_day_classifier(data.spark, data.folder)
    assert_same_rows(
        result.drop("probability"),
        days_pdf[days_pdf.date >= "2022-07-01"].itertuples(index=False),
    )

    scored = result.toPandas()
    assert scored.probability.between(0, 1, inclusive="neither").all()
    if len(scored) >= 1000:
        base_rate = days_pdf[days_pdf.date < "2022-07-01"].had_crash.mean()
        assert log_loss(scored.had_crash, scored.probability) < 0.9 * log_loss(
            scored.had_crash, base_rate
        )

    perturbed_df = load_weather_days(data).withColumn(
        "crash_count", expr("if(date >= '2022-07-01', 9, crash_count)")
    )
    assert_same_rows(
        predictions.predict_crash_days(perturbed_df, "2022-07-01").drop("had_crash"),
        result.drop("had_crash"),
    )


def test_severity_classifier_meets_auc_threshold_without_label_leakage(data):
    expected = run_sql(
        data.folder,
        f"""WITH {sql.DATED_CRASHES_CTE} SELECT site_id, state_case, year, max(fatals) >= 2 FROM dated
        WHERE fatals IS NOT NULL AND year >= 2022 GROUP BY ALL""",
    )
    result = modelling.crash_severity_classifier(data.spark, data.folder)
    assert_same_rows(result.drop("probability"), expected)

    scored = result.toPandas()
    assert scored.probability.between(0, 1).all()
    num_positives = scored.multi_fatal.sum()
    if num_positives >= 200:
        mean_rank = scored.probability.rank()[scored.multi_fatal].mean()
        roc_auc = (mean_rank - (num_positives + 1) / 2) / (len(scored) - num_positives)
        assert roc_auc > 0.65

    perturbed_df = data.crashes.withColumn(
        "fatals", expr("if(year >= 2022, fatals + 3, fatals)")
    )
    perturbed_result = predictions.predict_multi_fatal(
        facts.aggregate_site_days(data.weather), perturbed_df, data.case_specifics, 2022
    )
    assert_same_rows(perturbed_result.drop("multi_fatal"), result.drop("multi_fatal"))


def test_ozone_regression_beats_training_mean_without_label_leakage(data):
    training_query = f"""WITH {sql.SITE_DAYS_CTE}, {sql.SITE_OZONE_CTE}
        SELECT site_id, date, ozone_ppm FROM site_days LEFT JOIN site_ozone USING (site_id, date)
        WHERE (ozone_ppm IS NOT NULL AND day(date::DATE) % 5 <> 0)"""
    result = modelling.ozone_weather_regression(data.spark, data.folder)
    assert_same_rows(
        result.drop("estimate_ppm"), run_sql(data.folder, f"{training_query} IS FALSE")
    )

    scored = result.toPandas()
    assert np.isfinite(scored.estimate_ppm).all()
    if scored.ozone_ppm.count() >= 1000:
        training_mean = table(data, training_query).ozone_ppm.mean()
        squared_errors = [
            (scored.ozone_ppm - predicted) ** 2
            for predicted in (scored.estimate_ppm, training_mean)
        ]
        assert math.sqrt(squared_errors[0].mean() / squared_errors[1].mean()) < 0.8

    perturbed_df = facts.aggregate_sensor_days(data.ozone).withColumn(
        "ozone_ppm", expr("if(day(date) % 5 = 0, 9D, ozone_ppm)")
    )
    perturbed_result = predictions.estimate_ozone(
        facts.aggregate_site_days(data.weather), data.sites, perturbed_df
    )
    assert_same_rows(perturbed_result.drop("ozone_ppm"), result.drop("ozone_ppm"))


def test_monthly_forecast_beats_global_mean_without_label_leakage(data):
    expected = table(
        data,
        f"""WITH {sql.DATED_CRASHES_CTE},
        months AS (SELECT site_id, left(date, 7) AS year_month, count(*) AS n FROM dated
                   WHERE {sql.is_valid_date_sql("date")} GROUP BY ALL),
        trained AS (SELECT site_id, sum(n) / 18 AS level, printf('2022-%02d', unnest(range(7, 13))) AS year_month
                    FROM months WHERE months.year_month BETWEEN '2021-01' AND '2022-06' GROUP BY site_id)
        SELECT site_id, year_month, coalesce(n, 0) AS n, level
        FROM trained LEFT JOIN months USING (site_id, year_month)""",
    )
    result = modelling.monthly_crash_forecast(data.spark, data.folder)
    assert_same_rows(
        result.drop("forecast"), expected.drop(columns="level").itertuples(index=False)
    )

    scored = result.toPandas()
    assert scored.forecast.between(0, 1e9).all()
    if scored.site_id.nunique() >= 20:
        mae_scores = [
            (scored.crash_count - predicted).abs().mean()
            for predicted in (scored.forecast, expected.level.mean())
        ]
        assert mae_scores[0] < 0.5 * mae_scores[1]

    train_only_result = predictions.forecast_months(
        load_dated_crashes(data).filter("date < '2022-07'"), "2021-01", "2022-06"
    )
    assert_same_rows(train_only_result.drop("crash_count"), result.drop("crash_count"))


def test_sites_are_assigned_to_nearest_centroid_regardless_of_partitioning(data):
    result = modelling.site_climate_clusters(data.spark, data.folder)
    features_query = f"""WITH {sql.SITE_DAYS_CTE} SELECT site_id, avg(temp_max_f), avg(precip_sum), avg((precip_sum > 0)::INT)
        FROM site_days WHERE temp_max_f IS NOT NULL AND precip_sum >= 0 GROUP BY site_id"""
    assert_same_rows(result.drop("cluster"), run_sql(data.folder, features_query))

    sites_pdf = result.toPandas()
    features = sites_pdf[list(climate.CLIMATE_FEATURES)]
    features = (features - features.mean()) / features.std(ddof=0)
    assert set(sites_pdf.cluster) == set(range(min(5, len(features.drop_duplicates()))))
    centroids = features.groupby(sites_pdf.cluster).mean().to_numpy()
    assert (
        np.linalg.norm(features.to_numpy()[:, None] - centroids, axis=2).argmin(axis=1)
        == sites_pdf.cluster
    ).all()

    assert_same_rows(
        climate.cluster_sites_by_climate(
            facts.aggregate_site_days(data.weather).repartition(7)
        ),
        result,
    )


def test_cluster_count_is_capped_by_distinct_climates(spark):
    days = [
        (site, 70.1, 0.1 * (1 + site % 2)) for site in range(8) for _ in range(3 + site)
    ]
    days_df = create_local_dataframe(
        spark, days, "site_id bigint, temp_max_f double, precip_sum double"
    )
    assignments_df = (
        climate.cluster_sites_by_climate(days_df)
        .selectExpr("cluster", "site_id % 2")
        .distinct()
    )
    assert [cluster for cluster, _ in collect_sorted_rows(assignments_df)] == [0, 1]


def test_peer_comparison_uses_other_sites_in_same_cluster(spark):
    assignments_df = create_local_dataframe(
        spark, [(1, 0), (2, 0), (3, 1)], "site_id bigint, cluster int"
    )
    days = [
        (1, 0, 1),
        (1, 0, 1),
        (1, 2, 4),
        (1, None, 50),
        (2, 0, 2),
        (2, 1, 1),
        (3, 0, 0),
    ]
    days_df = create_local_dataframe(
        spark, days, "site_id bigint, precip_sum double, crash_count bigint"
    )
    result = climate.compare_with_peers(assignments_df, days_df)
    assert_same_rows(
        result,
        [
            (1, 0, 2.0, 1.5, 4.0, 0.5),
            (2, 0, 1.5, 2.0, 0.5, 4.0),
            (3, 1, 0.0, None, None, None),
        ],
    )


def test_maximise_raises_when_iteration_limit_is_reached(monkeypatch):
    def compute_derivatives(point):
        return newton.Derivatives(
            float(point[0] - np.exp(point[0])), 1 - np.exp(point), np.exp([point])
        )

    assert newton.maximise(
        compute_derivatives, np.array([9.0])
    ).coefficients == pytest.approx([0], abs=1e-9)
    monkeypatch.setattr(newton, "MAX_PASSES", 3)
    with pytest.raises(ArithmeticError, match="3 passes"):
        newton.maximise(compute_derivatives, np.array([9.0]))
