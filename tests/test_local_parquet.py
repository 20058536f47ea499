"""Tests for the Arrow-based partitioned Parquet writer, using Spark's writer as the reference."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr, struct

from hopstrata.session import create_local_dataframe
from hopstrata.storage import local_parquet
from hopstrata.storage.layout import TableLayout
from tests.support import day, utc_timestamp, collect_tuples

SCHEMA = "day date, city string, n int, `a.b` array<string>, seen timestamp"


def test_output_matches_spark_writer_without_checksum_files(spark, tmp_path):
    cities = [
        None,
        "",
        "007",
        "ç",
        "é" * 300,
        *(f"a{chr(code)}" for code in range(128)),
    ]
    rows = [
        (day(1), city, n, [None, [], ["x", None]][n % 3], utc_timestamp(1))
        for n, city in enumerate(cities * 2)
    ]
    df = create_local_dataframe(spark, rows, SCHEMA).withColumns(
        {"seen": struct("seen"), "notes": expr("if(n % 2 = 0, map('k', city), NULL)")}
    )
    layout = TableLayout(df.schema, ("day", "city"))
    arrow_dir = tmp_path / "a b"
    spark_dir = tmp_path / "usual"
    layout.write(df, str(arrow_dir))
    layout.write(df, str(spark_dir), compression="snappy")

    def read_output(root: Path):
        partition_dirs = {
            path.parent.relative_to(root) for path in root.rglob("*.parquet")
        }
        output_rows = collect_tuples(
            layout.read(spark, str(root), [str(root)]).orderBy("n")
        )
        return partition_dirs, output_rows, spark.read.parquet(str(root)).dtypes

    assert read_output(arrow_dir) == read_output(spark_dir)
    assert not list(arrow_dir.rglob("*.parquet.crc"))


def test_large_partition_is_written_to_single_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(local_parquet, "_ROW_GROUP_BYTES", 1000)
    df = spark.range(35_000, numPartitions=1).withColumn(
        "city", expr("if(id < 9, 'a', 'b')")
    )
    local_parquet.write_partitions(df, str(tmp_path / "table"), ["city"])
    output_df = spark.read.parquet(str(tmp_path / "table"))
    assert len(output_df.inputFiles()) == 2 and sorted(
        collect_tuples(output_df)
    ) == collect_tuples(df)


@pytest.mark.parametrize("rows_lost", [0, 1])
def test_task_retry_does_not_duplicate_rows(spark, tmp_path, monkeypatch, rows_lost):
    original_task_writer = local_parquet._task_writer
    root = str(tmp_path / "table")

    def make_retrying_writer(*args):
        write = original_task_writer(*args)

        def write_twice(batches):
            (batch,) = batches
            list(write([batch]))
            yield from write([batch.slice(rows_lost)])

        return write_twice

    monkeypatch.setattr(local_parquet, "_task_writer", make_retrying_writer)
    df = create_local_dataframe(
        spark, [(1, "a"), (2, "b")], "n int, city string"
    ).coalesce(1)
    if rows_lost:
        with pytest.raises(OSError, match="left rows behind"):
            local_parquet.write_partitions(df, root, ["city"])
    else:
        local_parquet.write_partitions(df, root, ["city"])
        assert sorted(collect_tuples(spark.read.parquet(root))) == [(1, "a"), (2, "b")]
