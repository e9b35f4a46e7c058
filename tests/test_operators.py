import math
import random
import re

import pytest
from pyspark.sql.functions import col

from roadlens.operators.components import connected_components, grid_components
from roadlens.operators.joins import lookup_join, semi_join, anti_join
from roadlens.operators.nearest import nearest_join
from roadlens.operators.ranks import with_row_number, with_cumulative_weight
from roadlens.operators.rows import (
    first_per_key,
    last_per_key,
    create_local_dataframe,
    union_all,
)
from roadlens.session import session_settings
from tests.support import assert_same_rows

KEEP_SMALL_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_first_and_last_per_key_keep_whole_rows_and_sort_nulls_first(spark):
    rows = [(1, None, "a"), (1, 2, None), (1, 1, "z"), (None, 5, "n")]
    df = create_local_dataframe(spark, rows, "key int, rank int, note string")
    assert_same_rows(
        last_per_key(df, ["key"], ["rank"]), [(1, 2, None), (None, 5, "n")]
    )
    assert_same_rows(
        first_per_key(df, ["key"], ["rank"]), [(1, None, "a"), (None, 5, "n")]
    )


def test_union_all_aligns_by_name_and_keeps_duplicates(spark):
    left_df = create_local_dataframe(spark, [(1, 2)], "a int, b int")
    right_df = create_local_dataframe(spark, [(3,), (3,)], "b int")
    assert_same_rows(union_all([left_df, right_df]), [(1, 2), (None, 3), (None, 3)])


def test_lookup_joins_never_match_null_keys(spark):
    df = create_local_dataframe(spark, [(1,), (1,), (2,), (None,)], "key int")
    lookup_df = create_local_dataframe(
        spark, [(1, "one"), (None, "none")], "key int, name string"
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], "left"),
        [(1, "one"), (1, "one"), (2, None), (None, None)],
    )
    assert_same_rows(semi_join(df, lookup_df.union(lookup_df), ["key"]), [(1,), (1,)])
    assert_same_rows(anti_join(df, lookup_df, ["key"]), [(2,), (None,)])


def test_row_numbers_are_consecutive_across_partitions(spark):
    with session_settings(spark, KEEP_SMALL_PARTITIONS):
        result = with_row_number(
            spark.range(5000).selectExpr("id * 7919 % 5000 AS value"),
            ["value"],
            "place",
        )
        assert_same_rows(result, [(value, value + 1) for value in range(5000)])


def test_cumulative_weight_resets_per_group(spark):
    rows = [
        (group, value, value % 7)
        for group in "ab"
        for value in range(300 if group == "a" else 40)
    ]
    expected = [
        (
            *row,
            sum(w for g, v, w in rows if g == row[0] and v < row[1]),
            sum(w for g, _, w in rows if g == row[0]),
        )
        for row in rows
    ]
    with session_settings(spark, KEEP_SMALL_PARTITIONS):
        weighted_df = create_local_dataframe(
            spark, rows[::-1], "kind string, value int, weight int"
        )
        assert_same_rows(
            with_cumulative_weight(weighted_df, ["value"], col("weight"), ["kind"]),
            expected,
        )


def haversine(point_a, point_b):
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    hav = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(hav)))


@pytest.mark.parametrize("max_km", [None, 25.0])
def test_nearest_join_matches_brute_force_near_dense_city_pole_and_date_line(
    spark, max_km
):
    rng = random.Random(3)

    def generate_coordinates(count):
        worldwide = [
            (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count)
        ]
        city = [(rng.gauss(33.7, 0.1), rng.gauss(-84.4, 0.1)) for _ in range(3 * count)]
        date_line = [
            (rng.gauss(52, 0.1), rng.choice([-1, 1]) * rng.uniform(179.8, 180))
            for _ in range(count)
        ]
        pole = [(rng.uniform(89.8, 90), rng.uniform(-180, 180)) for _ in range(count)]
        return worldwide + city + date_line + pole

    ties = [(0.0, 10.125), (0.0, 9.875), (0.0, 9.875)]
    targets = [
        (index, rng.randrange(2), *coords)
        for index, coords in enumerate(generate_coordinates(60))
    ]
    targets += [(1000 + index, 0, *coords) for index, coords in enumerate(ties)]
    points = [
        (index, rng.randrange(3), *coords)
        for index, coords in enumerate(generate_coordinates(40))
    ] + [(-1, 0, 0.0, 10.0)]

    expected = []
    for point in points:
        distances = [
            (haversine(point[2:], target[2:]), target[0])
            for target in targets
            if target[1] == point[1]
        ]
        distance, target = min(
            distances,
            key=lambda pair: (f"{pair[0]:020.8f}", pair[1]),
            default=(None, None),
        )
        if distance is not None and distance <= (max_km or math.inf):
            expected.append((*point, target, distance))

    columns = "day int, latitude double, longitude double"
    points_df = create_local_dataframe(spark, points, f"point int, {columns}")
    targets_df = create_local_dataframe(spark, targets, f"target int, {columns}")
    assert_same_rows(
        nearest_join(
            points_df, targets_df, "target", ["day"], max_km, cell_capacity=20
        ),
        expected,
    )


def test_nearest_join_shuffles_once_by_grid_cell_with_dense_targets(spark, capsys):
    rng = random.Random(7)
    locations = [
        (index, rng.uniform(33.6, 33.8), rng.uniform(-84.5, -84.3))
        for index in range(500)
    ]
    points, targets = locations[:200], locations[200:]
    nearest = [
        min((haversine(point[1:], target[1:]), target[0]) for target in targets)
        for point in points
    ]
    points_df = create_local_dataframe(
        spark, points, "point int, latitude double, longitude double"
    )
    targets_df = create_local_dataframe(
        spark, targets, "target int, latitude double, longitude double"
    )

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with session_settings(spark, settings):
        result = nearest_join(points_df, targets_df, "target", max_km=25.0)
        result.explain()
        assert_same_rows(
            result,
            [(*point, target, km) for point, (km, target) in zip(points, nearest)],
        )
    assert (
        len(re.findall(r"Exchange hashpartitioning\(_cell_x", capsys.readouterr().out))
        == 1
    )


def test_connected_components_on_chain_star_and_disconnected_graphs(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [("chain", *pair) for pair in zip(chain, chain[1:])] + [
        ("star", 99, leaf) for leaf in range(50, 99)
    ]
    edges += [("star", 1, 2), ("star", 2, 1), ("star", 3, 3)]
    roots_df = connected_components(
        create_local_dataframe(spark, edges, "shape string, node bigint, other bigint"),
        ["shape"],
    )
    expected = [("chain", node, 0) for node in range(1, 200)] + [
        ("star", node, 50) for node in range(51, 100)
    ]
    assert_same_rows(roots_df, [*expected, ("star", 2, 1)])


def test_grid_components_match_brute_force_across_tiles(spark):
    rng = random.Random(11)
    cells = [
        (site, y, x)
        for site in (1, 2)
        for y in range(-15, 15)
        for x in range(-15, 15)
        if rng.random() < 0.38
    ]
    clusters = []
    for site, y, x in cells:
        neighbours = {(site, y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)}
        adjacent = [cluster for cluster in clusters if cluster & neighbours]
        clusters = [cluster for cluster in clusters if not cluster & neighbours] + [
            {(site, y, x)}.union(*adjacent)
        ]

    cells_df = create_local_dataframe(
        spark,
        [(*cell, 3) for cell in cells],
        "site int, y bigint, x bigint, weight bigint",
    )
    result = grid_components(cells_df, ["site"], "y", "x", ["weight"], tile_size=4)
    assert_same_rows(
        result,
        [(*min(cluster), len(cluster), 3 * len(cluster)) for cluster in clusters],
    )
