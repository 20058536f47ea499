"""Tests for the general-purpose operators, checked against brute-force results."""

import random
import re
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import col, when

from hopstrata.operators import conform, counts, queries, sql
from hopstrata.operators.components import connected_components
from hopstrata.operators.joins import join_on, salted_join
from hopstrata.operators.nearest import nearest_neighbours
from hopstrata.operators.ordering import (
    exact_percentiles,
    with_preceding,
    with_running_total,
)
from hopstrata.operators.partitioning import find_hot_keys
from hopstrata.operators.similar_text import find_similar_pairs
from hopstrata.session import create_local_dataframe
from tests.brute_force import assert_nearest_neighbours, edit_distance
from tests.support import (
    assert_same_rows,
    day,
    utc_timestamp,
    physical_plan,
    run_sql,
    session_settings,
    collect_tuples,
)


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    keys = ["hot"] * 60 + [None] * 30 + ["a", "a", "b", ""]
    rows = [(key, i, rng.choice([None, 1, 2, 7, i])) for i, key in enumerate(keys)]
    return create_local_dataframe(
        spark, rng.sample(rows, len(rows)), "key string, place int, value long"
    )


def collect_ordered_groups(df):
    groups = {}
    for key, position, value in sorted(collect_tuples(df), key=lambda row: row[1]):
        groups.setdefault(key, {})[position] = value
    return groups


@pytest.mark.parametrize(
    "step",
    [
        lambda df: conform.require_columns(df, ["id", "x", "y"]),
        lambda df: conform.cast_columns(df, {"x": "string", "y": "string"}),
        lambda df: conform.drop_columns(df, ("x", "y")),
        lambda df: conform.rename_columns(df, {"x": "a", "y": "b"}),
    ],
)
def test_conform_error_lists_all_missing_columns(spark, step):
    with pytest.raises(conform.MissingFieldsError, match="missing fields: x, y"):
        step(spark.range(1))


def test_rename_columns_can_swap_names(spark):
    df = create_local_dataframe(spark, [(1, 2)], "a int, b int")
    assert conform.rename_columns(df, {"a": "b", "b": "a"}).first().asDict() == {
        "b": 1,
        "a": 2,
    }


def test_utc_date_ignores_session_time_zone(spark):
    df = create_local_dataframe(
        spark, [(utc_timestamp(1, 23, 59),), (utc_timestamp(2),)], "at timestamp"
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert collect_tuples(df.select(conform.utc_date(col("at")))) == [
            (day(1),),
            (day(2),),
        ]


def test_shares_of_grand_total(spark):
    df = create_local_dataframe(spark, [("a",), (None,), (None,)], "key string")
    counts_df = counts.count_by(df, ["key"])
    assert set(collect_tuples(counts.with_share(counts_df))) == {
        ("a", 1, 1 / 3 * 100),
        (None, 2, 2 / 3 * 100),
    }
    assert collect_tuples(counts.grand_total(counts_df.limit(0))) == [(0,)]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.cities_by_count, sql.CITIES_BY_COUNT),
        (queries.state_types_by_state, sql.STATE_TYPES_BY_STATE),
    ],
    ids=["by count", "by key"],
)
def test_sorted_queries_return_rows_in_order(spark, odd_dir, any_size, query, expected):
    assert collect_tuples(query(spark, odd_dir)) == collect_tuples(
        run_sql(odd_dir, expected)
    )


def test_finds_hot_key_when_cardinality_exceeds_sketch_capacity(spark, as_if_large):
    df = spark.range(300_000).selectExpr("if(id % 100 = 0, -1, id) AS key")
    assert list(find_hot_keys(df, ["key"], rows_per_task=2000).values()) == [2]


def test_window_splits_many_hot_keys_into_ranges(spark, as_if_large):
    df = spark.range(7500).selectExpr(
        "id % 1500 AS key", "id div 1500 AS place", "1 AS one"
    )
    assert len(find_hot_keys(df, ["key"])) == 1500
    totals_df = with_running_total(df, ["key"], ["place"], "one", "total")
    windows = re.findall(r"Window \[.*", physical_plan(totals_df))
    assert windows and all("_range" in window for window in windows)
    assert totals_df.filter("total = place + 1").count() == 7500


def test_hot_key_task_count_scales_with_row_count(skewed, as_if_large):
    assert sorted(find_hot_keys(skewed, ["key"]).values()) == [10, 20]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup_df = create_local_dataframe(
        spark, [("hot", 1), ("hot", 2), (None, 3), ("b", 4)], "key string, x int"
    )
    salted_df = salted_join(skewed, lookup_df, ["key"], how)
    assert "_salt" in physical_plan(salted_df)
    assert_same_rows(salted_df, join_on(skewed, lookup_df, ["key"], how))


def test_with_preceding_skips_nulls(skewed, any_size):
    sparse_col = when(col("place") % 25 == 1, col("place"))
    expected = [
        (
            position,
            max((p for p in group if p < position and p % 25 == 1), default=None),
        )
        for group in collect_ordered_groups(skewed).values()
        for position in group
    ]
    result_df = with_preceding(skewed, ["key"], ["place"], sparse_col, "before")
    assert_same_rows(result_df.select("place", "before"), expected)


def test_running_totals(skewed, any_size):
    df = skewed.dropna(subset="value")
    groups = collect_ordered_groups(df).values()
    expected = [
        pair for g in groups for pair in zip(g, accumulate(g.values()), strict=True)
    ]
    result_df = with_running_total(df, ["key"], ["place"], "value", "total")
    assert_same_rows(result_df.select("place", "total"), expected)


def test_exact_percentiles(skewed, any_size):
    expected = []
    for key, group in collect_ordered_groups(skewed).items():
        if values := sorted(value for value in group.values() if value is not None):
            percentiles = (
                values[(len(values) * percent + 99) // 100 - 1] for percent in (50, 95)
            )
            expected.append((key, len(values), *percentiles))
    assert_same_rows(
        exact_percentiles(skewed, ["key"], "value", {"p50": 50, "p95": 95}), expected
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark, any_size):
    path_nodes = random.Random(2).sample(range(600), 600)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((1000, leaf) for leaf in range(1001, 1200)),
        *((2000 + i, 2000 + (i + 1) % 5) for i in range(5)),
        (2001, 2000),
        (3000, 3000),
    ]
    actual = collect_tuples(
        connected_components(create_local_dataframe(spark, edges, "a int, b int"))
    )
    assert all(node // 1000 == component // 1000 for node, component in actual)
    assert sorted(Counter(component for _, component in actual).values()) == [
        5,
        200,
        600,
    ]


@pytest.mark.parametrize(
    ("max_edits", "max_bucket_entries"), [(2, 10_000), (2, 12), (1, 12)]
)
def test_find_similar_pairs_returns_every_pair_once(
    spark, max_edits, max_bucket_entries
):
    rng = random.Random(3)
    stems = ["".join(rng.choices("abé🍺", k=rng.randint(0, 6))) for _ in range(70)]
    templates = ("{}", "{} brewing company", "the old {} hall")
    texts = {template.format(stem) for stem in stems for template in templates}
    texts |= {f"{'x' * 150}{stem}{'yz' * 40}" for stem in stems[:15]}
    rows = [("one", value) for value in texts] + [
        ("other", "ab"),
        (None, "abc"),
        (None, "bc"),
    ]
    expected = [
        (block, *sorted((a, b)), edits)
        for (block, a), (other_block, b) in combinations(rows, 2)
        if block == other_block
        and (edits := edit_distance(a, b, max_edits)) <= max_edits
    ]
    df = create_local_dataframe(spark, rows, "block string, text string")
    actual = collect_tuples(
        find_similar_pairs(df, ["block"], max_edits, max_bucket_entries)
    )
    assert_same_rows(
        [(block, *sorted((a, b)), edits) for block, a, b, edits in actual], expected
    )


def test_nearest_neighbours_at_varying_densities(spark, any_size):
    rng = random.Random(4)

    def sample_points(lon, lat, spread_degrees, count):
        offsets = ((rng.uniform(-1, 1), rng.uniform(-1, 1)) for _ in range(count))
        return [
            ((lon + x * spread_degrees + 180) % 360 - 180, lat + y * spread_degrees)
            for x, y in offsets
        ]

    positions = [
        *sample_points(10, 20, 1e-6, 150),
        *sample_points(10, 20, 0.01, 150),
        *sample_points(10, 20, 5, 200),
        *sample_points(180, -17, 0.5, 30),
        *sample_points(0, 0, 0.5, 30),
        *[(-70.5, 41.25)] * 20,
        *[(0, 90), (120, 90), (-60, 89.9), (180, 50), (-180, 50)],
        *[(100, 0), (100, 0.4496), (110, 0), (110, 0.4497)],
    ]
    points = {f"p{i}": position for i, position in enumerate(positions)}
    rows = [(point_id, *position) for point_id, position in points.items()]
    df = create_local_dataframe(
        spark, rows, "id string, longitude double, latitude double"
    )
    assert_nearest_neighbours(collect_tuples(nearest_neighbours(df, 50)), points, 50)
