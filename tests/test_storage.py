"""Tests for read consistency of each table type after reruns, failed writes and interruptions."""

import shutil
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import input_file_name, raise_error

from hopstrata.session import create_local_dataframe
from hopstrata.storage import appended
from hopstrata.storage.appended import AppendedTable
from hopstrata.storage.folder import Folder
from hopstrata.storage.keyed import DELETED, MAX_CHANGE_FOLDERS, KeyedTable
from hopstrata.storage.layout import TableLayout, list_files
from hopstrata.storage.snapshots import SUCCESS_MARKER, SnapshotTable
from hopstrata.storage.workspace import CHECKPOINT_DIR_KEY, get_shared_folder
from tests.support import (
    assert_same_rows,
    day,
    get_file_mtimes,
    physical_plan,
    fail_at_commit,
    collect_tuples,
)

DATED_SCHEMA = "ingestion_date date, city string, n int"
EDGE_CASE_CITIES = [
    "007",
    "7",
    "a/b",
    "50%",
    "%41",
    "ç+x ",
    "..",
    "é" * 300,
    "\x00",
    "}",
    "None",
    None,
]


@pytest.fixture
def dated(spark, tmp_path):
    return SnapshotTable(spark, tmp_path, DATED_SCHEMA, ("city",))


def make_dated_df(spark, *rows):
    return create_local_dataframe(
        spark, [(day(day_no), city, n) for day_no, city, n in rows], DATED_SCHEMA
    )


def test_write_once_skips_finished_dates(spark, dated, caplog):
    assert dated.write_once(make_dated_df(spark, (1, "a", 1)), [day(1)]) == [day(1)]
    mtimes_before = get_file_mtimes(dated.path(day(1)))
    later_df = make_dated_df(spark, (1, "b", 2), (2, "b", 3))
    assert dated.write_once(later_df, [day(1), day(2)]) == [day(2)]
    assert get_file_mtimes(dated.path(day(1))) == mtimes_before
    assert "2024-03-01 is finished already" in caplog.text
    assert_same_rows(dated.read(), make_dated_df(spark, (1, "a", 1), (2, "b", 3)))


def test_write_once_preserves_concurrently_committed_snapshot(
    spark, dated, monkeypatch
):
    original_write = TableLayout.write

    def write_after_concurrent_commit(*args):
        monkeypatch.undo()
        dated.write_once(make_dated_df(spark, (1, "fast", 1)), [day(1)])
        original_write(*args)

    monkeypatch.setattr(TableLayout, "write", write_after_concurrent_commit)
    assert dated.write_once(make_dated_df(spark, (1, "slow", 2)), [day(1)]) == []
    assert collect_tuples(dated.read()) == [(day(1), "fast", 1)]


def test_replace_overwrites_all_partitions_of_target_date_only(spark, dated, tmp_path):
    dated.replace(make_dated_df(spark, (1, "a", 1), (1, "b", 2), (2, "a", 3)))
    dated.replace(make_dated_df(spark, (1, "a", 9)))
    expected_df = make_dated_df(spark, (1, "a", 9), (2, "a", 3))
    assert_same_rows(dated.read(), expected_df)
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select(*expected_df.columns), expected_df
    )


def test_unfinished_snapshot_is_ignored_and_rewritten(spark, dated):
    dated.replace(make_dated_df(spark, (1, "a", 1), (2, "left over", 2)))
    Path(dated.path(day(2)), SUCCESS_MARKER).unlink()
    assert (dated.finished_dates(), dated.unfinished_dates()) == ([day(1)], [day(2)])
    assert dated.read([day(2)]).isEmpty()
    dated.write_once(make_dated_df(spark, (2, "b", 3)), [day(2)])
    assert_same_rows(dated.read(), make_dated_df(spark, (1, "a", 1), (2, "b", 3)))


def test_failed_write_leaves_table_unchanged(spark, dated, tmp_path):
    dated.replace(make_dated_df(spark, (1, "a", 1)))
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(PySparkException, match="lost"):
        dated.replace(dated.read().withColumn("n", raise_error("lost").cast("int")))
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("unicode_names", [True, False])
def test_arbitrary_partition_values_round_trip(
    spark, dated, tmp_path, monkeypatch, unicode_names
):
    monkeypatch.setattr(Folder, "allows_unicode_names", lambda _: unicode_names)
    df = make_dated_df(
        spark, *((1, city, n) for n, city in enumerate(EDGE_CASE_CITIES))
    )
    dated.replace(df)
    assert_same_rows(dated.read(), df)
    cities = ["7", "ç+x ", "é" * 300]
    assert_same_rows(
        dated.read(only={"city": cities}).select("city"), [(c,) for c in cities]
    )
    assert (
        all(str(path).isascii() for path in get_file_mtimes(tmp_path)) != unicode_names
    )


def test_only_partition_names_over_length_limit_are_hashed(spark, dated, tmp_path):
    within_limit = ["市" * 30, "x" * 250, "/" * 83 + "x"]
    too_long = ["市" * 84, "x" * 251, "/" * 84]
    dated.replace(
        make_dated_df(spark, *((1, city, 0) for city in within_limit + too_long))
    )
    raw_values = {
        city
        for (city,) in collect_tuples(spark.read.parquet(str(tmp_path)).select("city"))
    }
    assert raw_values & {*within_limit, *too_long} == set(within_limit)


def test_replace_is_atomic_when_interrupted_at_any_step(spark, dated, monkeypatch):
    dated.replace(make_dated_df(spark, (1, "a", 0), (2, "other", 0)))
    previous_value = 0

    def fail_at_step(step, call_counter, method):
        def wrapper(*args):
            if next(call_counter) == step:
                raise RuntimeError("stopped by the test")
            return method(*args)

        return wrapper

    # Each attempt starts from the state left by the previous failed attempt.
    for attempt, step in enumerate([0, 1, 2, 1, 2, 1, 3, 2, 4], 1):
        with monkeypatch.context() as patched, pytest.raises(
            RuntimeError, match="stopped"
        ):
            call_counter = count()
            for name in ("write_text", "move"):
                patched.setattr(
                    Folder,
                    name,
                    fail_at_step(step, call_counter, getattr(Folder, name)),
                )
            dated.replace(make_dated_df(spark, (1, "a", attempt)))
        (_, _, current_value), other_row = sorted(collect_tuples(dated.read()))
        assert current_value in (previous_value, attempt) and other_row == (
            day(2),
            "other",
            0,
        )
        assert dated.finished_dates() == [day(1), day(2)]
        previous_value = current_value


def test_filtered_read_prunes_partitions(spark, dated):
    dated.replace(make_dated_df(spark, (1, "a", 1), (1, "b", 2)))
    for path in Path(dated.path(day(1)), "city=b").glob("*.parquet"):
        path.write_text("damaged on purpose for this test")
    assert collect_tuples(dated.read(only={"city": ["a"]})) == [(day(1), "a", 1)]


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, tmp_path, "key string, n int", ["key"], buckets=1)


def changes(spark, values):
    rows = [(key, n, n is None) for key, n in values.items()]
    return create_local_dataframe(spark, rows, f"key string, n int, {DELETED} boolean")


def test_merge_upserts_and_deletes_before_and_after_compaction(spark, keyed):
    keys, expected = [None, "", "a", "b", "c"], {}
    for step in range(MAX_CHANGE_FOLDERS + 3):
        values = {keys[step % 5]: step, keys[(step + 3) % 5]: None}
        keyed.merge(changes(spark, values), [f"step {step}"])
        expected = {key: n for key, n in (expected | values).items() if n is not None}
        assert_same_rows(keyed.read(), list(expected.items()))
    assert len({Path(path).parent for path in keyed.read().inputFiles()}) == 2
    assert len(keyed.applied()) == MAX_CHANGE_FOLDERS + 3


def test_small_batch_does_not_read_or_rewrite_other_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("hopstrata.storage.keyed.MAX_CHANGE_FOLDERS", 1)
    KeyedTable(spark, tmp_path, "key string, n int", ["key"], buckets=16).replace(
        spark.range(2000).selectExpr("string(id) AS key", "0 AS n")
    )
    table = KeyedTable(spark, tmp_path, "key string, n int", ["key"])
    ((target_file,),) = collect_tuples(
        table.read().filter("key = '7'").select(input_file_name())
    )
    other_files = {
        path: path.read_bytes()
        for path in tmp_path.rglob("*.parquet")
        if str(path) not in target_file
    }
    assert len(other_files) == 15
    for path in other_files:
        path.write_text("damaged on purpose for this test")

    for n in (1, 3, 2, 4):
        table.merge(table.winners(changes(spark, {"7": n}), ["n"]))
    for path, content in other_files.items():
        path.write_bytes(content)
    assert target_file not in table.read().inputFiles()
    assert_same_rows(table.read().groupBy("n").count(), [(0, 1999), (4, 1)])


def test_interrupted_merge_preserves_previous_version(spark, keyed):
    keyed.merge(changes(spark, {"a": 1}), ["first"])
    with fail_at_commit():
        keyed.merge(changes(spark, {"a": 2, "b": 2}), ["second"])
    assert (collect_tuples(keyed.read()), keyed.applied()) == ([("a", 1)], ["first"])
    keyed.merge(changes(spark, {"c": 3}))
    assert_same_rows(keyed.read(), [("a", 1), ("c", 3)])


def test_superseded_folders_are_not_needed_by_readers(spark, keyed):
    for n in (1, 2):
        keyed.replace(changes(spark, {"a": n}))
    keyed.merge(changes(spark, {"b": 3}))
    (superseded,) = keyed.superseded()
    shutil.rmtree(superseded)
    assert_same_rows(keyed.read(), [("a", 2), ("b", 3)])


@pytest.fixture
def fragmented(spark, tmp_path):
    table = AppendedTable(spark, tmp_path, "city string, n int", ["city"])
    for cities in (
        ["hot"] * 9 + [None, "a/b [once]"],
        ["hot"] * 3 + [None],
        ["hot"] * 10,
    ):
        table.append(
            create_local_dataframe(
                spark, [(city, 1) for city in cities], "city string, n int"
            )
        )
    return table


def test_compaction_minimises_file_count_and_skips_compact_partitions(
    fragmented, any_size
):
    rows = collect_tuples(fragmented.read())
    old_files = set(fragmented.read().inputFiles())
    assert_same_rows(
        fragmented.compact(max_rows=5), [("hot", 3), (None, 2), ("a/b [once]", 1)]
    )
    assert_same_rows(fragmented.read(), rows)
    row_counts_df = list_files(fragmented.read(), ["city"]).select("city", "rows")
    assert_same_rows(
        row_counts_df, [("hot", 5)] * 4 + [("hot", 2), (None, 2), ("a/b [once]", 1)]
    )
    new_files = set(fragmented.read().inputFiles())
    assert len(old_files & new_files) == 1

    fragmented.compact(max_rows=5)
    assert set(fragmented.read().inputFiles()) == new_files


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, fragmented):
    rows = collect_tuples(fragmented.read())
    with fail_at_commit():
        fragmented.compact()
    assert_same_rows(fragmented.read(), rows)
    fragmented.compact()
    fragmented.append(create_local_dataframe(spark, [("hot", 2)], "city string, n int"))
    assert_same_rows(fragmented.read(), [*rows, ("hot", 2)])


def test_auto_compaction_handles_arbitrary_partition_names(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(appended, "MAX_APPENDS", 2)
    table = AppendedTable(
        spark, tmp_path / "a 100% table", "city string, n int", ["city"]
    )
    rows = [(city, n) for n, city in enumerate(EDGE_CASE_CITIES)]
    for _ in range(3):
        table.append(create_local_dataframe(spark, rows, "city string, n int"))
    assert_same_rows(table.read(), rows * 3)
    assert len(table.read().inputFiles()) == len(EDGE_CASE_CITIES)


def test_unpartitioned_table_can_be_compacted(spark, tmp_path):
    table = AppendedTable(spark, tmp_path, "id long")
    for _ in range(2):
        table.append(spark.range(3))
    for _ in range(2):
        table.compact()
        assert (table.read().count(), len(table.read().inputFiles())) == (6, 1)


def make_stub_session(master, conf):
    """Return a stub SparkSession with no checkpoint directory set."""
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    assert (
        get_shared_folder(make_stub_session(master, {CHECKPOINT_DIR_KEY: "hdfs:/x"}))
        == "hdfs:/x"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(make_stub_session(master, {}))


def test_local_session_reuses_temporary_checkpoint_dir():
    session = make_stub_session("local[2]", {})
    assert Path(get_shared_folder(session)).is_dir()
    assert get_shared_folder(session) == get_shared_folder(session)


def test_read_uses_one_listing_job_and_one_scan_per_date(spark, tmp_path):
    schema = "ingestion_date date, state string, city string, n int"
    sc = spark.sparkContext
    rows = [
        (day(d), state, str(n), n) for d in (1, 2) for state in "abc" for n in range(40)
    ]
    table = SnapshotTable(spark, tmp_path, schema, ("state", "city"))
    table.replace(create_local_dataframe(spark, rows, schema))
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        stored_df = table.read()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert physical_plan(stored_df).count("Scan parquet") == 2
    assert_same_rows(stored_df, rows)
    assert len(sc.statusTracker().getJobIdsForGroup(tmp_path.name)) == 2
    assert (
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.threshold") == "32"
    )
