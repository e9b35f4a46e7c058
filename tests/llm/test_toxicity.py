import random

import numpy as np
import pytest

from roadlens.llm import queries
from roadlens.llm.ordinal import SparseMatrix, fit_cumulative_link
from roadlens.llm.toxicity import fit_severity, score_toxicity
from roadlens.operators.rows import create_local_dataframe
from tests.llm.support import (
    collect_by_id,
    make_documents,
    random_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
# Synthetic placeholders for abusive words, keyed by severity grade.
TOXIC_WORDS_BY_GRADE = {
    0: [],
    1: ["blargh", "fribble"],
    2: ["gronk", "snurd"],
    5: ["zarg", "vrax"],
}


def make_toxic_text(seed, grade):
    rng = random.Random(seed)
    return " ".join(
        rng.choices(random_text(0, 300).split(), k=80)
        + rng.choices(TOXIC_WORDS_BY_GRADE[grade] or [""], k=3)
    )


@pytest.fixture(scope="module")
def graded(spark):
    grades = [list(TOXIC_WORDS_BY_GRADE)[doc_id % 4] for doc_id in range(600)]
    docs = make_documents(
        spark, [make_toxic_text(doc_id, grade) for doc_id, grade in enumerate(grades)]
    )
    labels = [*enumerate(grades[:400]), (None, 5), (1, 0), (401, None)]
    return (
        docs,
        grades,
        fit_severity(
            with_clashing_columns(docs),
            create_local_dataframe(spark, labels, LABELS_SCHEMA),
        ),
    )


def test_ordinal_regression_recovers_true_parameters():
    rng = np.random.default_rng(1)
    weights = np.array([2, -1, 0, 0.5])
    thresholds = np.array([-1, 0.5, 2.5])
    dense = rng.normal(size=(20_000, 4)) * (rng.random((20_000, 4)) < 0.5)
    grades = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=20_000))
    features = SparseMatrix(*np.nonzero(dense), dense[dense != 0], dense.shape)

    fitted_weights, fitted_thresholds = fit_cumulative_link(
        features, grades, np.ones(4), penalty=0.1
    )

    assert fitted_weights == pytest.approx(weights, abs=0.08)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.08)


def test_predicts_grades_for_held_out_documents(graded):
    docs, grades, model = graded
    predictions = collect_by_id(score_toxicity(docs.filter("doc_id >= 400"), model))

    assert (
        model.grades.tolist() == list(TOXIC_WORDS_BY_GRADE)
        and (np.diff(model.thresholds) > 0).all()
    )
    assert (
        np.mean(
            [
                row.severity_grade == grades[doc_id]
                for doc_id, row in predictions.items()
            ]
        )
        > 0.9
    )
    assert (
        np.mean(
            [
                abs(row.expected_severity - grades[doc_id])
                for doc_id, row in predictions.items()
            ]
        )
        < 0.3
    )
    assert all(row.toxic == (grades[doc_id] > 0) for doc_id, row in predictions.items())


def test_scoring_handles_edge_case_rows(spark, graded):
    long_clean_text = random_text(0, 300) * 600
    toxic_suffix_text = (
        f"{random_text(0, 300) * 300} {' '.join([make_toxic_text(1, 5)] * 2000)}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, long_clean_text),
        (4, toxic_suffix_text),
        (5, "GRONK!"),
        (5, "GRONK!"),
        (None, "zarg"),
    ]
    scored = score_toxicity(
        with_clashing_columns(make_documents(spark, rows)), graded[2]
    )

    assert {doc_id for doc_id, row in collect_by_id(scored).items() if row.toxic} == {
        4,
        5,
        None,
    }
    assert [row.label for row in scored.select("label").collect()] == [
        "own label"
    ] * len(rows)
    assert score_toxicity(make_documents(spark, []), graded[2]).count() == 0


@pytest.mark.parametrize(
    "labels, expected",
    [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 2)], 1), ([(0, 0), (1, 1)], 0.5)],
)
def test_uninformative_labels_give_constant_probability(spark, labels, expected):
    docs = make_documents(spark, [None, "two", "three"])
    scored = score_toxicity(
        docs, fit_severity(docs, create_local_dataframe(spark, labels, LABELS_SCHEMA))
    )
    assert [row.toxic_probability for row in scored.collect()] == pytest.approx(
        [expected] * 3, abs=0.01
    )


def test_held_out_accuracy_on_the_corpus(spark, sample, corpus, corpus_labels):
    docs, labels = (
        queries.read_table(spark, sample.folder, name)
        for name in ("documents", "labels")
    )
    predictions = collect_by_id(
        score_toxicity(docs, fit_severity(docs, labels.filter("doc_id % 4 > 0")))
    )
    held_out = [
        (predictions[doc_id].toxic, label.toxic)
        for doc_id, label in corpus_labels.items()
        if doc_id % 4 == 0
    ]

    assert np.mean([flagged for flagged, toxic in held_out if toxic]) >= 0.5
    assert np.mean([flagged for flagged, toxic in held_out if not toxic]) <= 0.02
    graded_rows = queries.toxicity_grades(spark, sample.folder).collect()
    assert len(graded_rows) == len(corpus) and {
        row.severity_grade for row in graded_rows
    } >= {0, 2, 3}
