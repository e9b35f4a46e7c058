import math
import random

import pytest
from pyspark.sql.functions import col

from roadlens.analytics import significance
from roadlens.operators.rows import create_local_dataframe
from tests.support import assert_same_rows


def test_two_sided_p_value_matches_erfc(spark):
    scores_df = spark.range(-900, 901).select((col("id") / 100).alias("score"))
    for z_score, p_value in scores_df.select(
        "score", significance.two_sided_p_value(col("score"))
    ).collect():
        assert p_value == pytest.approx(
            math.erfc(abs(z_score) / math.sqrt(2)), rel=1e-11, abs=0
        )


def test_benjamini_hochberg_matches_reference_across_rank_ranges_ties_and_families(
    spark, monkeypatch
):
    monkeypatch.setattr(significance, "_RANKS_PER_RANGE", 7)
    rng = random.Random(1)
    rows = [(rng.choice("ab"), round(rng.random() ** 2, 2)) for _ in range(200)]

    def compute_q_value(family, p_value):
        p_values = [p for row_family, p in rows if row_family == family]
        return min(
            p * len(p_values) / sum(other_p <= p for other_p in p_values)
            for p in p_values
            if p >= p_value
        )

    adjusted_df = significance.apply_benjamini_hochberg(
        create_local_dataframe(spark, rows, "family string, p_value double"), "family"
    )
    assert_same_rows(adjusted_df, [(*row, compute_q_value(*row)) for row in rows])
