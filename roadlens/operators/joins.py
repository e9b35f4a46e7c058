"""Skew-tolerant joins between raw rows and aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadlens.operators.rows import all_not_null


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which uses bounded memory at any input size.

    Spark estimates a DataFrame's size from its compressed files. A table of days or cases can be a hundred
    times larger in memory, so millions of rows can appear to fit under the broadcast threshold.
    """
    return df.hint("merge")


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df`` to a ``lookup`` that was aggregated by ``on``. Null keys never match.

    Adaptive query execution (AQE) splits a skewed partition of ``df`` only when both sides come directly
    from a shuffle, but Spark would run the lookup's final aggregation in the join stage. A null-safe
    comparison requires different partitioning from the aggregate, which forces a separate shuffle of the
    aggregated lookup and keeps skew handling available. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    key_aliases = {column: f"_lookup_{column}" for column in on}
    aliased_lookup = lookup.filter(all_not_null(on)).withColumnsRenamed(key_aliases)
    join_conditions = [
        col(column).eqNullSafe(col(alias)) for column, alias in key_aliases.items()
    ]
    return df.join(aliased_lookup, join_conditions, how).drop(*key_aliases.values())


def semi_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in ``other``. Tolerates skew on either side."""
    return lookup_join(df, other.select(*on).distinct(), on, "semi")


def anti_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is null or missing from ``other``. Tolerates skew on either side."""
    return lookup_join(df, other.select(*on).distinct(), on, "anti")
