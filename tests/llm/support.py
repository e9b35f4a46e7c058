"""Synthetic document generators and pure-Python reference implementations for operator tests."""

import random
from collections.abc import Iterable

import regex
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import create_map, lit

from roadlens.operators.rows import create_local_dataframe

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row version digest check line line_no length count label hub bucket buckets words runs start end piece copy "
    "original stratum slack rank kept offset partition sequence_id toxic leaks license removed_lines removed_spans"
).split()


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of random lowercase words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    words = text.split(" ")
    for pos in random.Random(seed).sample(range(len(words)), num_edits):
        words[pos] = f"new{seed}x{pos}"
    return " ".join(words)


def make_documents(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Create a DataFrame from (``doc_id``, ``text``) pairs. A text without an ID uses its index as ``doc_id``."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return create_local_dataframe(
        spark, pairs, "doc_id BIGINT, text STRING"
    ).repartition(3)


def with_clashing_columns(frame: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit(f"own {name}")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in frame.columns
    }
    return frame.withColumns({**extra_columns, "odd.name": create_map(lit(1), lit(2))})


def collect_by_id(frame: DataFrame, key: str = "doc_id") -> dict[int | None, Row]:
    return {row[key]: row for row in frame.collect()}


def reference_words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def reference_shingles(text: str | None, size: int) -> list[tuple[str, ...]]:
    words = reference_words(text)
    return [
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    ]
