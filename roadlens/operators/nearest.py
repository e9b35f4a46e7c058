"""An exact nearest-neighbour join on the sphere, using an adaptive 3D grid that subdivides dense cells."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    rint,
    sequence,
    struct,
    xxhash64,
)

from roadlens.functions.geo import EARTH_RADIUS_KM, cartesian_km, haversine_km
from roadlens.operators.rows import all_not_null, first_per_key, union_all
from roadlens.session import materialize

_AXES = ("x", "y", "z")
_CELL_COLUMNS = [f"_cell_{axis}" for axis in _AXES]
_SPLITS_PER_AXIS = 4
_PADDED_EARTH_DIAMETER_KM = 2.001 * EARTH_RADIUS_KM
# One millimetre: the minimum cell size, and the tolerance that keeps floating-point error from pruning a tie.
_RESOLUTION_KM = 1e-6


def nearest_join(
    points: DataFrame,
    targets: DataFrame,
    target_id: str,
    same: Sequence[str] = (),
    max_km: float | None = None,
    cell_capacity: int = 2048,
) -> DataFrame:
    """Join each point to its nearest target and add ``distance_km``, breaking ties by the lowest ``target_id``.

    Both DataFrames need a valid ``latitude`` and ``longitude``, and the rows of ``points`` must be distinct.
    Only targets that match on the ``same`` columns and lie within ``max_km`` are considered. Unmatched
    points are dropped.

    Space is partitioned into cubic cells, and a cell's sorted targets are searched only if there are at most
    ``cell_capacity``. Denser cells are subdivided, and subcells that cannot contain a closer target than one
    already seen are pruned. The capacity therefore bounds the work without affecting the result.
    """
    payload_columns = [
        column
        for column in targets.columns
        if column not in ("latitude", "longitude", *same)
    ]
    locations = _with_cartesian_coordinates(
        first_per_key(targets, [*same, "latitude", "longitude"], [target_id]), "_target"
    )
    locations = materialize(
        locations.withColumnsRenamed(
            {"latitude": "_target_latitude", "longitude": "_target_longitude"}
        )
    )
    cell_km = (
        _PADDED_EARTH_DIAMETER_KM if max_km is None else 8 * (max_km + _RESOLUTION_KM)
    )
    searches = _assign_initial_cells(
        _with_cartesian_coordinates(points, "_point"), cell_km, max_km
    )
    cell_key = [*same, *_CELL_COLUMNS]

    def find_candidates(searches: DataFrame, cell_targets: DataFrame) -> DataFrame:
        searches = searches.select(*points.columns, *_CELL_COLUMNS)
        cell_targets = cell_targets.select(
            *cell_key, *payload_columns, "_target_latitude", "_target_longitude"
        )
        return _find_nearest_in_cells(
            searches,
            cell_targets,
            cell_key,
            _PADDED_EARTH_DIAMETER_KM if max_km is None else max_km,
        )

    candidates = []
    while True:
        cell_targets = locations.withColumns(_cell_index_columns("_target", cell_km))
        # Always subdivide a cell that covers the whole Earth, so no point is searched against all targets.
        capacity = 0 if cell_km >= _PADDED_EARTH_DIAMETER_KM else cell_capacity
        dense_cells = materialize(
            cell_targets.groupBy(*cell_key).count().filter(col("count") > capacity)
        )
        if cell_km <= _RESOLUTION_KM or dense_cells.isEmpty():
            candidates.append(find_candidates(searches, cell_targets))
            break
        if not candidates:
            searches = materialize(searches)
        candidates.append(
            find_candidates(searches, cell_targets.join(dense_cells, cell_key, "anti"))
        )
        locations = materialize(cell_targets.join(dense_cells, cell_key, "semi"))
        cell_km /= _SPLITS_PER_AXIS
        searches = materialize(
            _subdivide_searches(searches, locations, cell_key, cell_km, points.columns)
        )

    distance = haversine_km(
        *map(col, ("latitude", "longitude", "_target_latitude", "_target_longitude"))
    )
    pairs = union_all(candidates).select(
        *points.columns, *payload_columns, distance.alias("distance_km")
    )
    if max_km is not None:
        pairs = pairs.filter(col("distance_km") <= max_km)
    distance_micrometres = rint(col("distance_km") * 1e9)
    return first_per_key(pairs, points.columns, [distance_micrometres, target_id])


def _find_nearest_in_cells(
    searches: DataFrame, targets: DataFrame, cell_key: Sequence[str], radius_km: float
) -> DataFrame:
    """Pair each search row with the nearest target in its cell, including ties.

    Within a cell, targets sort before points, so a task buffers one cell's targets and streams the points.
    Cartesian coordinates compress poorly, so they are computed after the shuffle.
    """
    point_columns = searches.columns
    target_columns = [column for column in targets.columns if column not in cell_key]
    combined_df = union_all([searches, targets]).filter(all_not_null(cell_key))
    lat_lon = (
        coalesce(column, f"_target_{column}") for column in ("latitude", "longitude")
    )
    sorted_df = (
        combined_df.repartition(*cell_key)
        .withColumn("_is_point", col("latitude").isNotNull())
        .sortWithinPartitions(xxhash64(*cell_key), *cell_key, "_is_point")
        .withColumns(
            {
                f"_{axis}": value
                for axis, value in zip(_AXES, cartesian_km(*lat_lon), strict=True)
            }
        )
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_targets = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered_targets, batch]).combine_chunks()
            key_changed = [
                pc.not_equal(table[column][1:], table[column][:-1]).to_numpy()
                for column in cell_key
            ]
            cell_ids = np.cumsum(np.append(0, np.any(key_changed, axis=0)))
            coords = np.column_stack([table[f"_{axis}"].to_numpy() for axis in _AXES])
            is_point = table["_is_point"].to_numpy()
            buffered_targets = table.filter(
                ~is_point & (cell_ids == cell_ids[-1])
            ).to_batches()
            if is_point.any() and not is_point.all():
                point, target = _sweep_nearest(cell_ids, coords, is_point, radius_km)
                columns = (
                    table.select(point_columns).take(point).columns
                    + table.select(target_columns).take(target).columns
                )
                yield from pa.table(
                    columns, names=point_columns + target_columns
                ).to_batches()

    return sorted_df.mapInArrow(search_partition, combined_df.schema)


def _sweep_nearest(
    cell_ids: np.ndarray, coords: np.ndarray, is_point: np.ndarray, radius_km: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired row indices of points and their nearest targets in the same cell.

    Each cell's targets are sorted along the axis with the largest extent. Each point sweeps that axis in both
    directions until the distance along the axis alone exceeds the shortest distance found.
    """
    points = np.flatnonzero(is_point)
    targets = np.flatnonzero(~is_point)
    bbox_min, bbox_max = (
        np.full((cell_ids[-1] + 1, len(_AXES)), bound) for bound in (np.inf, -np.inf)
    )
    np.minimum.at(bbox_min, cell_ids[targets], coords[targets])
    np.maximum.at(bbox_max, cell_ids[targets], coords[targets])
    sweep_coords = coords[
        np.arange(len(cell_ids)), (bbox_max - bbox_min).argmax(axis=1)[cell_ids]
    ]
    # Complex numbers sort by their real part first, giving a composite (cell, coordinate) sort key.
    sort_keys = cell_ids + 1j * sweep_coords
    targets = targets[np.argsort(sort_keys[targets])]
    start = np.searchsorted(sort_keys[targets], sort_keys[points])

    point = np.tile(points, 2)
    cursor = np.concatenate([start, start - 1])
    step = np.repeat([1, -1], len(points))
    radius = np.full(len(cell_ids), radius_km + _RESOLUTION_KM)
    candidates = []
    while len(point):
        target = targets.take(cursor, mode="clip")
        is_active = (
            (cursor >= 0)
            & (cursor < len(targets))
            & (cell_ids[target] == cell_ids[point])
        )
        is_active &= np.abs(sweep_coords[target] - sweep_coords[point]) <= radius[point]
        point = point[is_active]
        target = target[is_active]
        cursor = (cursor + step)[is_active]
        step = step[is_active]
        distance = np.linalg.norm(coords[target] - coords[point], axis=1)
        np.minimum.at(radius, point, distance + _RESOLUTION_KM)
        in_radius = distance <= radius[point]
        candidates.append((point[in_radius], target[in_radius], distance[in_radius]))
    point, target, distance = map(np.concatenate, zip(*candidates))
    is_nearest = distance <= radius[point]
    return point[is_nearest], target[is_nearest]


def _with_cartesian_coordinates(df: DataFrame, prefix: str) -> DataFrame:
    coordinates = cartesian_km(col("latitude"), col("longitude"))
    return df.withColumns(
        {
            f"{prefix}_{axis}": value
            for axis, value in zip(_AXES, coordinates, strict=True)
        }
    )


def _cell_index(coordinate: Column, cell_km: float) -> Column:
    return floor((coordinate + EARTH_RADIUS_KM) / cell_km)


def _cell_index_columns(prefix: str, cell_km: float) -> dict[str, Column]:
    return {
        f"_cell_{axis}": _cell_index(col(f"{prefix}_{axis}"), cell_km) for axis in _AXES
    }


def _euclidean_norm(component_sql: str) -> Column:
    """Return the Euclidean norm of the vector whose component along ``{axis}`` is given by ``component_sql``."""
    squares = (f"pow({component_sql.format(axis=axis)}, 2)" for axis in _AXES)
    return expr(f"sqrt({' + '.join(squares)})")


def _assign_initial_cells(
    points: DataFrame, cell_km: float, max_km: float | None
) -> DataFrame:
    """Return one search row per point and cell within its search radius.

    The radius, ``_reach``, bounds the chord distance, which never exceeds the great-circle distance.
    """
    if max_km is None:
        return points.withColumns(
            {
                **_cell_index_columns("_point", cell_km),
                "_reach": lit(_PADDED_EARTH_DIAMETER_KM),
            }
        )
    radius = max_km + _RESOLUTION_KM
    for axis in _AXES:
        coordinate = col(f"_point_{axis}")
        cells = sequence(
            _cell_index(coordinate - radius, cell_km),
            _cell_index(coordinate + radius, cell_km),
        )
        points = points.withColumn(f"_cell_{axis}", explode(cells))
    return points.withColumn("_reach", lit(radius))


def _subdivide_searches(
    searches: DataFrame,
    targets: DataFrame,
    cell_key: Sequence[str],
    subcell_km: float,
    point_key: Sequence[str],
) -> DataFrame:
    """Reassign each search in a dense cell to the subcells that could still contain the nearest target."""
    subcells = targets.groupBy(
        *cell_key,
        *(
            _cell_index(col(f"_target_{axis}"), subcell_km).alias(f"_part_{axis}")
            for axis in _AXES
        ),
    ).agg(
        *(F.min(f"_target_{axis}").alias(f"_low_{axis}") for axis in _AXES),
        *(F.max(f"_target_{axis}").alias(f"_high_{axis}") for axis in _AXES),
        F.min(struct(*(col(f"_target_{axis}").alias(axis) for axis in _AXES))).alias(
            "_witness"
        ),
    )
    lower_bound = _euclidean_norm(
        "greatest(_low_{axis} - _point_{axis}, _point_{axis} - _high_{axis}, 0D)"
    )
    upper_bound = _euclidean_norm("_witness.{axis} - _point_{axis}")
    point_columns = [*point_key, *(f"_point_{axis}" for axis in _AXES)]
    with_bounds = searches.join(subcells, list(cell_key)).select(
        *point_columns,
        *(col(f"_part_{axis}").alias(f"_cell_{axis}") for axis in _AXES),
        lower_bound.alias("_at_least"),
        least("_reach", upper_bound + _RESOLUTION_KM).alias("_reach"),
    )
    in_radius = col("_at_least") <= col("_reach")
    tightened = with_bounds.filter(in_radius).withColumn(
        "_reach", F.min("_reach").over(Window.partitionBy(*point_key))
    )
    return tightened.filter(in_radius).drop("_at_least")
