"""Tests that incremental merges produce the same tables as a single full load."""

import pytest
from pyspark.sql.functions import col

from hopstrata.feed import DATE_COLUMN, RETAINED_FIELDS
from hopstrata.history import sql
from hopstrata.history.landed import UpsertedDirectory
from hopstrata.history.merged import CityCounts, CurrentDirectory, VersionHistory
from hopstrata.operators.calendar import snapshot_dates
from hopstrata.operators.listings import daily_listings
from hopstrata.operators.queries import count_by_city
from hopstrata.sources.tables import LINES, SNAPSHOTS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    get_file_mtimes,
    fail_at_commit,
    collect_tuples,
)


@pytest.fixture
def history(spark, odd_dir):
    return SNAPSHOTS.read(spark, odd_dir)


def filter_by_dates(df, *dates):
    return df.filter(col(DATE_COLUMN).isin(*dates))


def test_current_directory_merges_out_of_order_snapshots(
    spark, history, odd_dir, tmp_path
):
    for day_no in (5, 1, 9, 2, 6):
        assert CurrentDirectory(spark, tmp_path).merge(
            filter_by_dates(history, day(day_no))
        ) == [day(day_no)]
    assert_matches_sql(
        CurrentDirectory(spark, tmp_path).read(), odd_dir, sql.CURRENT_DIRECTORY
    )


def test_as_of_reconstructs_every_snapshot_after_daily_merges(
    spark, history, odd_dir, tmp_path
):
    versions = VersionHistory(spark, tmp_path)
    dates = snapshot_dates(history)
    for date in dates:
        versions.merge(filter_by_dates(history, date))
    assert_matches_sql(versions.read(), odd_dir, sql.VERSION_HISTORY)
    for date in dates:
        snapshot_df = daily_listings(filter_by_dates(history, date)).select(
            *RETAINED_FIELDS
        )
        assert_same_rows(versions.as_of(date), snapshot_df)


def test_city_counts_match_latest_merged_snapshot(spark, history, odd_dir, tmp_path):
    counts = CityCounts(spark, tmp_path)
    for dates in ([day(1)], [day(2), day(5)], [day(6)], [day(9)]):
        counts.merge(filter_by_dates(history, *dates))
        assert_same_rows(
            counts.read(),
            filter_by_dates(count_by_city(spark, odd_dir), dates[-1]).drop(DATE_COLUMN),
        )
    assert_matches_sql(counts.changes.read(), odd_dir, sql.CITY_COUNT_CHANGES)


@pytest.mark.parametrize("table_type", [CurrentDirectory, VersionHistory, CityCounts])
def test_merge_is_atomic_and_idempotent(spark, history, tmp_path, table_type):
    table, full_load_table = (
        table_type(spark, tmp_path / name) for name in ("stopped", "at_once")
    )
    table.merge(filter_by_dates(history, day(1), day(2)))
    rows_before = collect_tuples(table.read())
    with fail_at_commit():
        table.merge(history)
    assert_same_rows(table.read(), rows_before)

    assert table.merge(history) == [day(5), day(6), day(9)]
    full_load_table.merge(history)
    assert_same_rows(table.read(), full_load_table.read())

    mtimes_before = get_file_mtimes(tmp_path)
    assert table.merge(history) == []
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_merge_does_not_read_archived_versions(spark, history, odd_dir, tmp_path):
    versions = VersionHistory(spark, tmp_path)
    versions.merge(filter_by_dates(history, day(1), day(2), day(5)))
    archived_files = {
        path: path.read_bytes() for path in (tmp_path / "earlier").rglob("*.parquet")
    }
    for path in archived_files:
        path.write_text("damaged on purpose for this test")
    versions.merge(history)
    for path, content in archived_files.items():
        path.write_bytes(content)
    assert archived_files and assert_matches_sql(
        versions.read(), odd_dir, sql.VERSION_HISTORY
    )


def test_version_history_rejects_out_of_order_snapshot(spark, history, tmp_path):
    versions = VersionHistory(spark, tmp_path)
    versions.merge(filter_by_dates(history, day(5)))
    with pytest.raises(ValueError, match="Cannot merge 2024-03-01 after 2024-03-05"):
        versions.merge(history)


def test_upsert_is_atomic_idempotent_and_order_independent(
    spark, history, odd_dir, tmp_path
):
    directory = UpsertedDirectory(spark, tmp_path)
    lines_df = LINES.read(spark, odd_dir)
    directory.reset(history)
    rows_before = collect_tuples(directory.read())
    with fail_at_commit():
        directory.upsert(lines_df)
    assert_same_rows(directory.read(), rows_before)

    directory.upsert(lines_df.filter("line_id > 40"))
    directory.upsert(lines_df.filter("line_id <= 40"))
    assert_matches_sql(directory.read(), odd_dir, sql.UPSERTED_DIRECTORY)
    directory.upsert(lines_df)
    assert_matches_sql(directory.read(), odd_dir, sql.UPSERTED_DIRECTORY)
