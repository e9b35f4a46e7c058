"""Connected components of graphs and grid cells, for components of any size or diameter."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pandas_udf,
    pmod,
    shiftright,
    struct,
)

from roadlens.operators.joins import lookup_join
from roadlens.session import materialize

# Cell IDs are encoded as row * _ROW_STRIDE + column + _ROW_STRIDE / 2, so they sort by row and then by column.
_ROW_STRIDE = 2**32
_FORWARD_NEIGHBOUR_OFFSETS = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)


def connected_components(edges: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Label each node with ``root``, the minimum node of its component. Root nodes themselves are omitted.

    Components are computed per group from the edges (``node``, ``other``), using the alternating star
    contraction of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
    iterations is logarithmic in path length, and no iteration collects a node's neighbours in one place.
    """
    node_key = [*group_by, "node"]

    def orient_edges(pairs: DataFrame, src: str, dst: str) -> DataFrame:
        ordered = pairs.select(
            *group_by, greatest(src, dst).alias("node"), least(src, dst).alias("other")
        )
        return ordered.filter("node <> other")

    def with_min_neighbour(df: DataFrame) -> DataFrame:
        return lookup_join(
            df,
            df.groupBy(*node_key).agg(least(F.min("other"), "node").alias("least")),
            node_key,
        )

    graph = materialize(orient_edges(edges, "node", "other").distinct())
    while True:
        symmetric = graph.unionByName(
            graph.selectExpr(*group_by, "other AS node", "node AS other")
        )
        node_status = symmetric.groupBy(*node_key).agg(
            expr("count(*) > 1 AND min(other) < node").alias("inner")
        )
        if node_status.filter(col("inner")).isEmpty():
            return graph.withColumnRenamed("other", "root")
        large_stars = orient_edges(
            with_min_neighbour(symmetric).filter("other > node"), "other", "least"
        ).distinct()
        with_min = with_min_neighbour(large_stars)
        graph = materialize(
            orient_edges(with_min, "other", "least")
            .union(orient_edges(with_min, "node", "least"))
            .distinct()
        )


def grid_components(
    cells: DataFrame,
    group_by: Sequence[str],
    row: str,
    column: str,
    measures: Sequence[str],
    tile_size: int = 256,
) -> DataFrame:
    """Aggregate distinct cells into one row per 8-connected component (diagonal neighbours count as adjacent).

    In the result, ``row`` and ``column`` identify the component's minimum cell, ``cells`` is its cell count
    and ``measures`` are summed. Each tile of at most ``tile_size`` squared cells is labelled in memory; only
    the few local components that connect across a tile boundary go through the distributed algorithm.
    """

    def decode_row(cell: Column) -> Column:
        return shiftright(cell, 32)

    def decode_column(cell: Column) -> Column:
        return pmod(cell, lit(_ROW_STRIDE)) - _ROW_STRIDE // 2

    def get_tile_id(cell: Column) -> Column:
        return floor(decode_row(cell) / tile_size) * _ROW_STRIDE + floor(
            decode_column(cell) / tile_size
        )

    @pandas_udf("array<bigint>")
    def label_tiles(tiles: pd.Series) -> pd.Series:
        return pd.Series([_label_tile_components(tile.tolist()) for tile in tiles])

    labelled = materialize(
        cells.withColumn(
            "cell",
            col(row).cast("bigint") * _ROW_STRIDE + col(column) + _ROW_STRIDE // 2,
        )
        .groupBy(*group_by, get_tile_id(col("cell")))
        .agg(collect_list(struct("cell", *measures)).alias("member"))
        .select(
            *group_by,
            inline(arrays_zip("member", label_tiles("member.cell").alias("node")))
        )
        .select(*group_by, "member.*", "node")
    )
    cross_tile = labelled.select(
        *group_by,
        "node",
        "cell",
        explode(
            array(*(col("cell") + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS))
        ).alias("touched")
    ).filter(get_tile_id(col("touched")) != get_tile_id(col("cell")))
    edges = cross_tile.join(
        labelled.selectExpr(*group_by, "cell AS touched", "node AS other"),
        [*group_by, "touched"],
    )

    tile_components = labelled.groupBy(*group_by, "node").agg(
        count("*").alias("cells"), *(F.sum(c).alias(c) for c in measures)
    )
    root_cell = coalesce("root", "node")
    return (
        tile_components.join(
            connected_components(edges, group_by), [*group_by, "node"], "left"
        )
        .groupBy(
            *group_by,
            decode_row(root_cell).alias(row),
            decode_column(root_cell).alias(column)
        )
        .agg(*(F.sum(name).alias(name) for name in ("cells", *measures)))
    )


def _label_tile_components(cells: list[int]) -> list[int]:
    """Label each cell in a tile with the minimum cell ID of its component, using flood fill."""
    unvisited, labels = set(cells), {}
    for seed in sorted(cells):
        frontier = {seed} & unvisited
        while frontier:
            unvisited -= frontier
            labels.update(dict.fromkeys(frontier, seed))
            frontier = {
                cell + sign * offset
                for cell in frontier
                for offset in _FORWARD_NEIGHBOUR_OFFSETS
                for sign in (1, -1)
            } & unvisited
    return [labels[cell] for cell in cells]
