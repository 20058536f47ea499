"""Tests for streaming jobs with out-of-order rows, multiple batches and restarts after failure."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, input_file_name

from hopstrata.sources.tables import JSON_FILES, LINES, RESPONSES, SNAPSHOTS
from hopstrata.storage.keyed import KeyedTable
from hopstrata.storage.workspace import get_shared_folder
from hopstrata.streaming import sql
from hopstrata.streaming.lines import (
    LatestRecords,
    LinesToSilver,
    NewListings,
    TypeChanges,
)
from hopstrata.streaming.live_gold import LiveGold
from hopstrata.streaming.summaries import CityReport, ErrorWindows, FileMonitor
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    with_read_counter,
    get_file_mtimes,
    make_df,
    utc_timestamp,
    fail_at_commit,
)

JOBS = {
    LinesToSilver: (LINES, sql.LINES_IN_SILVER),
    LatestRecords: (LINES, sql.LATEST_RECORDS),
    NewListings: (LINES, sql.NEW_LISTINGS),
    TypeChanges: (LINES, sql.TYPE_CHANGES),
    LiveGold: (LINES, sql.LIVE_REPORTS),
    CityReport: (SNAPSHOTS, sql.CITY_REPORT),
    ErrorWindows: (RESPONSES, sql.ERROR_WINDOWS),
    FileMonitor: (JSON_FILES, sql.FILE_STATUS),
}


@pytest.mark.parametrize("job_type", JOBS)
def test_restarted_stream_does_not_lose_or_duplicate_rows(
    spark, odd_dir, tmp_path, job_type
):
    table, expected_sql = JOBS[job_type]
    rows = make_edge_case_tables()[table]
    input_dir = Path(table.path(tmp_path))
    random.Random(5).shuffle(rows)
    input_dir.mkdir()

    def write_batch(batch_no):
        pq.write_table(
            to_arrow_table(table, rows[batch_no::3]), input_dir / f"{batch_no}.parquet"
        )

    def run_stream():
        static_dfs = (
            [SNAPSHOTS.read(spark, odd_dir)]
            if job_type in (NewListings, LiveGold)
            else []
        )
        return job_type(spark, tmp_path / "job", *static_dfs).catch_up(
            table.stream(spark, tmp_path)
        )

    write_batch(0)
    run_stream()
    write_batch(1)
    # A table commits the batch before Spark checkpoints it as complete, so Spark will replay it.
    with fail_at_commit(after=True):
        run_stream()
    write_batch(2)
    run_stream()
    assert_matches_sql(run_stream(), odd_dir, expected_sql)


def lines(spark, *rows):
    """Build a synthetic LINES DataFrame from (line ID, fetch hour, record text) tuples."""
    values = [
        {
            "line_id": line_id,
            "fetched_at": utc_timestamp(1, hour),
            "landed_at": utc_timestamp(2),
            "record": text,
        }
        for line_id, hour, text in rows
    ]
    return make_df(spark, LINES, values)


def test_late_events_insert_update_and_retract_type_changes(spark, tmp_path):
    job = TypeChanges(spark, tmp_path)

    def process_events(*events):
        rows = [
            (n, hour, f'{{"id":"a","brewery_type":"{brewery_type}"}}')
            for n, hour, brewery_type in events
        ]
        job.absorb(job.prepare(lines(spark, *rows)))
        return job.read().select("line_id", "old_type", "new_type")

    assert_same_rows(
        process_events((1, 1, "nano"), (2, 9, "closed")), [(2, "nano", "closed")]
    )
    assert_same_rows(
        process_events((3, 4, "micro")), [(3, "nano", "micro"), (2, "micro", "closed")]
    )
    assert_same_rows(
        process_events((4, 6, "closed")), [(3, "nano", "micro"), (4, "micro", "closed")]
    )


def test_batch_scans_only_affected_event_bucket_once(
    spark, tmp_path, as_if_large, monkeypatch
):
    job = TypeChanges(spark, tmp_path)
    original_scan = KeyedTable._scan
    counters = []
    job.absorb(
        lines(spark, *((n, n % 9, f'{{"id":"{n % 200}"}}') for n in range(2000)))
    )
    by_file = (
        job.events.read().select("id", input_file_name().alias("file")).groupBy("file")
    )
    counts_df = by_file.agg(
        count("*").alias("events"), F.max(col("id") == "7").alias("own")
    )
    bucket_size = counts_df.filter("own").first().events
    mtimes_before = get_file_mtimes(get_shared_folder(spark))

    def scan_with_counter(*args):
        df, counter = with_read_counter(original_scan(*args))
        counters.append(counter)
        return df

    monkeypatch.setattr(KeyedTable, "_scan", scan_with_counter)
    job.absorb(lines(spark, (5000, 20, '{"id":"7","brewery_type":"closed"}')))
    assert sum(counter.value for counter in counters) == bucket_size < 200
    assert get_file_mtimes(get_shared_folder(spark)).keys() <= mtimes_before.keys()
    assert_same_rows(job.read().select("line_id", "new_type"), [(5000, "closed")])


def test_malformed_lines_are_quarantined_once_with_raw_text(spark, tmp_path):
    job = LinesToSilver(spark, tmp_path)
    batch_df = lines(
        spark, (1, 0, '{"id":null}'), (2, 0, '{"id":'), (2, 0, '{"id":'), (3, 0, None)
    )
    for _ in range(2):
        job.absorb(job.prepare(batch_df))
    assert_same_rows(job.read().select("line_id"), [(1,)])
    assert_same_rows(
        job.quarantine.read().select("line_id", "record"), [(2, '{"id":'), (3, None)]
    )
