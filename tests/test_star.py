"""Tests that the star schema preserves every row and keeps its surrogate keys stable."""

from pyspark.sql.functions import col

from hopstrata.feed import DATE_COLUMN, RETAINED_FIELDS
from hopstrata.operators.conform import conform_location
from hopstrata.plans.queries import build_star_schema
from hopstrata.plans.star import DIMENSIONS, StarSchema
from hopstrata.sources.tables import SNAPSHOTS
from tests.support import (
    assert_same_rows,
    day,
    collect_dicts,
    get_file_mtimes,
    fail_at_commit,
    collect_tuples,
)

VALUE_COLUMNS = ("record_no", DATE_COLUMN, *RETAINED_FIELDS)


def assert_valid_star_schema(result_df, snapshots_df):
    rows = collect_dicts(result_df)
    expected_df = conform_location(snapshots_df).select(*VALUE_COLUMNS)
    assert_same_rows([tuple(map(row.get, VALUE_COLUMNS)) for row in rows], expected_df)
    for dimension, fields in DIMENSIONS.items():
        pairs = {(row[f"{dimension}_key"], tuple(map(row.get, fields))) for row in rows}
        keys, members = map(set, zip(*pairs, strict=True))
        assert len(pairs) == len(keys - {None}) == len(members)


def test_preserves_rows_with_one_key_per_dimension_member(spark, any_dir):
    assert_valid_star_schema(
        build_star_schema(spark, any_dir), SNAPSHOTS.read(spark, any_dir)
    )


def test_keys_are_stable_across_incremental_interrupted_and_repeated_loads(
    spark, odd_dir, tmp_path
):
    star = StarSchema(spark, tmp_path)
    snapshots_df = SNAPSHOTS.read(spark, odd_dir)
    star.load(snapshots_df.filter(col(DATE_COLUMN) == day(2)))
    initial_rows = collect_tuples(star.read())
    with fail_at_commit(after=True):
        star.load(snapshots_df)
    assert_same_rows(star.read(), initial_rows)

    assert star.load(snapshots_df) == [day(1), day(5), day(6), day(9)]
    assert_same_rows(star.read().filter(col(DATE_COLUMN) == day(2)), initial_rows)
    assert_valid_star_schema(star.read(), snapshots_df)
    mtimes_before = get_file_mtimes(tmp_path)
    assert star.load(snapshots_df) == [] and get_file_mtimes(tmp_path) == mtimes_before


def test_empty_input_returns_no_facts(spark, empty_dir):
    assert collect_tuples(build_star_schema(spark, empty_dir)) == []
