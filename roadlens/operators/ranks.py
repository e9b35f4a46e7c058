"""Globally ordered running totals and row numbers, without a single-partition window."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id
from pyspark.sql.types import LongType, StructField, StructType

from roadlens.operators.rows import create_local_dataframe
from roadlens.session import materialize


def with_cumulative_weight(
    df: DataFrame, order_by: Sequence[str], weight: Column, groups: Sequence[str] = ()
) -> DataFrame:
    """Add ``weight_before`` (the exclusive running total in ``order_by`` order) and ``weight_total`` per group.

    Rows are range-partitioned, and each partition's running total is offset by the sum of the preceding
    partitions. Range bounds are sampled, so the partitioned data is checkpointed to keep it consistent across
    both reads and any task retries. ``order_by`` must be unique within a group, and ``groups`` must be non-null
    and very low-cardinality, because the offsets (one per shuffle partition and group) are broadcast.
    """
    partitioned = materialize(
        df.withColumn("_weight", weight.cast("bigint"))
        .repartitionByRange(*groups, *order_by)
        .withColumn("_range", spark_partition_id())
    )
    running_window = (
        Window.partitionBy(*groups, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    weight_before = (
        col("_offset") + F.sum("_weight").over(running_window) - col("_weight")
    )
    return partitioned.join(
        broadcast(_compute_range_offsets(partitioned, groups)), [*groups, "_range"]
    ).select(*df.columns, weight_before.alias("weight_before"), "weight_total")


def _compute_range_offsets(partitioned: DataFrame, groups: Sequence[str]) -> DataFrame:
    partition_sums = sorted(
        partitioned.groupBy("_range", *groups).agg(F.sum("_weight")).collect()
    )
    totals, offsets = Counter(), []
    for partition_id, *group, weight in partition_sums:
        offsets.append((partition_id, tuple(group), totals[tuple(group)]))
        totals[tuple(group)] += weight
    fields = [partitioned.schema[name] for name in ("_range", *groups)]
    fields += [StructField(name, LongType()) for name in ("_offset", "weight_total")]
    rows = [
        (partition_id, *group, offset, totals[group])
        for partition_id, group, offset in offsets
    ]
    return create_local_dataframe(partitioned.sparkSession, rows, StructType(fields))


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a global 1-based row number, ordered by ``order_by``, as the bigint column ``output_column``."""
    cumulative = with_cumulative_weight(df, order_by, lit(1))
    return cumulative.select(
        *df.columns, (col("weight_before") + 1).alias(output_column)
    )
