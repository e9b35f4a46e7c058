"""Toxicity scoring by ordinal regression on term frequencies, with a vocabulary learned from labels."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, exp, first, greatest, lit, log

from roadlens.llm.frames import (
    flat_map_texts,
    sample_labelled_documents,
    materialize,
    make_text_udf,
    version,
)
from roadlens.llm.ordinal import (
    SparseMatrix,
    compute_exceedance_probabilities,
    fit_cumulative_link,
)
from roadlens.llm.vectors import HashIndex, offsets_to_row_ids
from roadlens.llm.words import split_words, count_values_per_row

# Minimum G-test statistic (p < 0.00002) and odds ratio for a word's association with toxic documents to
# make it a feature. In a large sample, even the most common words would pass the G-test alone.
_MIN_ASSOCIATION = 18
_MIN_ODDS_RATIO = 2
# Features grow only logarithmically above a term frequency of _SATURATION. _EXTRA_WORDS is added to each
# text's word count as smoothing, so that a single word doesn't flag a short text as toxic.
_SATURATION = 0.003
_EXTRA_WORDS = 20
_RIDGE_PENALTY = 0.3


@dataclass(frozen=True)
class SeverityModel:
    """A fitted ordinal model: word hashes, their weights, ascending grades and the thresholds between grades."""

    vocabulary: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    num_toxic_grades: int = 3,
    max_training_rows: int = 40_000,
    max_features: int = 5_000,
) -> SeverityModel:
    """Fit a severity model on at most ``max_training_rows`` labelled documents.

    ``label_col`` in ``labels`` holds the grade: 0 if harmless, otherwise higher. With binary labels, the
    toxic documents are split into ``num_toxic_grades`` quantile bins by their weighted density of toxic
    words. Pass 1 to keep the labels binary.

    Null labels are ignored, and texts are deduplicated, keeping the highest grade. With fewer than two
    distinct grades, the model always predicts the only grade, or 0 if there is none.
    """
    examples = materialize(
        sample_labelled_documents(docs, labels, label_col, max_training_rows)
        .groupBy(version().alias("example"))
        .agg(F.max("label").cast("double").alias("grade"), first("text").alias("text"))
    )
    grade_table = examples.select("example", "grade").toArrow().sort_by("example")
    grades = grade_table["grade"].to_numpy()
    if len(np.unique(grades)) < 2:
        return SeverityModel(
            np.zeros(0, np.uint64),
            np.zeros(0),
            np.array([grades.max(initial=0)]),
            np.zeros(0),
        )
    vocabulary, log_odds = _select_vocabulary(examples, grades, max_features)

    vocab_index = HashIndex(vocabulary)

    def featurize(texts: pa.Array) -> Iterator[tuple]:
        matrix = _extract_features(texts, vocab_index, len(vocabulary))
        yield matrix.rows, matrix.columns.astype(np.int32), matrix.values.astype(
            np.float32
        )

    entries = flat_map_texts(
        examples.drop("grade"), featurize, "feature INT, value FLOAT"
    ).toArrow()
    entries = entries.sort_by([("example", "ascending"), ("feature", "ascending")])
    row_ids = np.searchsorted(
        grade_table["example"].to_numpy(), entries["example"].to_numpy()
    )
    shape = (len(grades), len(vocabulary))
    features = SparseMatrix(
        row_ids, entries["feature"].to_numpy(), entries["value"].to_numpy(), shape
    )

    if set(grades) == {0, 1}:
        density = features.times(log_odds)
        bin_edges = np.quantile(
            density[grades > 0], np.arange(1, num_toxic_grades) / num_toxic_grades
        )
        grades = grades * (1 + np.searchsorted(bin_edges, density))
    levels, ranks = np.unique(grades, return_inverse=True)
    weights, thresholds = fit_cumulative_link(features, ranks, log_odds, _RIDGE_PENALTY)
    return SeverityModel(vocabulary, weights, levels, thresholds)


def score_toxicity(
    docs: DataFrame, model: SeverityModel, max_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_severity``, the median ``severity_grade``, ``toxic_probability`` and ``toxic`` to every row.

    A document is toxic if the probability of a grade above 0 exceeds ``max_probability``. Rows are scored
    independently, without a shuffle. A null or empty text scores the same as one with no vocabulary words.
    """
    vocab_index = HashIndex(model.vocabulary)
    grade_increments = np.diff(model.grades)
    num_harmless_grades = int(np.sum(model.grades <= 0))
    output_cols = ["expected_severity", "severity_grade", "toxic_probability"]

    def predict(texts: pa.Array) -> pa.Array:
        scores = _extract_features(texts, vocab_index, len(model.vocabulary)).times(
            model.weights
        )
        exceedance = compute_exceedance_probabilities(
            scores, np.array([-np.inf, *model.thresholds, np.inf])
        )
        expected = model.grades[0] + (exceedance[:, 1:-1] * grade_increments).sum(
            axis=1
        )
        median = model.grades[(exceedance[:, 1:-1] > 0.5).sum(axis=1)]
        return pa.StructArray.from_arrays(
            [expected, median, exceedance[:, num_harmless_grades].copy()], output_cols
        )

    prediction = make_text_udf(
        predict, f"STRUCT<{', '.join(f'{name}: DOUBLE' for name in output_cols)}>"
    )("text")
    return (
        docs.withColumn("toxic", prediction)
        .withColumns({name: col("toxic")[name] for name in output_cols})
        .withColumn("toxic", col("toxic_probability") > max_probability)
    )


def _extract_features(
    texts: pa.Array, vocab_index: HashIndex, vocab_size: int
) -> SparseMatrix:
    """Build a sparse document-term matrix of smoothed, log-scaled term frequencies."""
    words = split_words(texts)
    positions, feature_ids = vocab_index.matches(words.hashes)
    cells, counts = np.unique(
        (np.searchsorted(words.bounds, positions, "right") - 1) * vocab_size
        + feature_ids,
        return_counts=True,
    )
    row_ids, feature_ids = np.divmod(cells, max(1, vocab_size))
    frequencies = counts / (words.counts[row_ids] + _EXTRA_WORDS)
    return SparseMatrix(
        row_ids,
        feature_ids,
        np.log1p(frequencies / _SATURATION),
        (len(texts), vocab_size),
    )


def _select_vocabulary(
    examples: DataFrame, grades: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and log odds ratios of the words most associated with grades above the lowest."""

    def extract_distinct_words(texts: pa.Array) -> Iterator[tuple]:
        words = split_words(texts)
        hashes, _, offsets = count_values_per_row(words.hashes, words.bounds)
        yield offsets_to_row_ids(offsets), hashes.view(np.int64)

    num_docs = len(grades)
    num_pos = int(np.sum(grades > grades.min()))
    doc_freq = col("uses")
    pos_present = col("raised")
    neg_present = doc_freq - pos_present
    pos_absent = num_pos - pos_present
    neg_absent = num_docs - num_pos - doc_freq + pos_present

    def sum_xlogx(*counts: Column | int) -> Column:
        return sum(lit(count) * log(greatest(lit(count), lit(1))) for count in counts)

    cell_terms = sum_xlogx(pos_present, neg_present, pos_absent, neg_absent, num_docs)
    marginal_terms = sum_xlogx(
        doc_freq, num_docs - doc_freq, num_pos, num_docs - num_pos
    )
    top_words = (
        flat_map_texts(
            examples.select("grade", "text"), extract_distinct_words, "word BIGINT"
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("uses"),
            count_if(col("grade") > float(grades.min())).alias("raised"),
        )
        .withColumn("association", 2 * (cell_terms - marginal_terms))
        .withColumn(
            "log_odds",
            log(
                (pos_present + 1)
                / (pos_absent + 1)
                * (neg_absent + 1)
                / (neg_present + 1)
            ),
        )
        .filter(
            (col("association") >= _MIN_ASSOCIATION)
            & (exp("log_odds") >= _MIN_ODDS_RATIO)
        )
        .orderBy(desc("association"), "word")
        .limit(max_features)
        .toArrow()
    )
    return (
        top_words["word"].to_numpy().view(np.uint64),
        top_words["log_odds"].to_numpy(),
    )
