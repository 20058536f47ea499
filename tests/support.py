"""Shared test helpers for building small tables and comparing results."""

import json
import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hopstrata.feed import FEED_FIELDS
from hopstrata.operators.partitioning import ROWS_PER_TASK, SMALL_INPUT_BYTES
from hopstrata.sources.tables import (
    CSV_FILES,
    JSON_FILES,
    LINES,
    RESPONSES,
    SNAPSHOTS,
    RawTable,
)
from hopstrata.storage.versions import VersionedTable

RAW_TABLES = (SNAPSHOTS, RESPONSES, JSON_FILES, LINES, CSV_FILES)

# Force small test inputs through the code paths for large, skewed tables.
LARGE_INPUT_CONF = {
    SMALL_INPUT_BYTES: "-1",
    ROWS_PER_TASK: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def day(day_of_month: int) -> date:
    return date(2024, 3, day_of_month)


def utc_timestamp(day_of_month: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2024, 3, day_of_month, hour, minute, tzinfo=UTC)


def to_arrow_table(table: RawTable, rows: list[dict]) -> pa.Table:
    """Convert ``rows`` to Arrow using the table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(table.schema)))


def write_tables(output_dir: Path, rows_by_table: dict[RawTable, list[dict]]) -> str:
    """Write all raw tables to ``output_dir``; those not in ``rows_by_table`` are empty."""
    for table in RAW_TABLES:
        pq.write_table(
            to_arrow_table(table, rows_by_table.get(table, [])),
            table.path(str(output_dir)),
        )
    return str(output_dir)


def with_snapshot_defaults(rows: list[dict]) -> list[dict]:
    """Add a default record number, ingestion date and fetch time to rows that omit them."""
    defaults = {"ingestion_date": day(1), "fetched_at": utc_timestamp(1)}
    return [
        {"record_no": record_no, **defaults, **row}
        for record_no, row in enumerate(rows, 1)
    ]


def make_df(spark, table: RawTable, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows))


def make_snapshots_df(spark, rows: list[dict]) -> DataFrame:
    return make_df(spark, SNAPSHOTS, with_snapshot_defaults(rows))


def make_feed_record(**overrides: object) -> dict:
    """Build a feed record with every field present, defaulting to null."""
    return dict.fromkeys(FEED_FIELDS) | overrides


def responses(spark, rows: list[dict]) -> DataFrame:
    """Build a responses DataFrame, defaulting to a successful first attempt at page 1.

    Unless a row sets ``body``, its ``records`` value is serialized as the JSON body.
    """
    defaults = {
        "ingestion_date": day(1),
        "run_no": 1,
        "page": 1,
        "attempt": 1,
        "http_status": 200,
    }
    response_rows = [
        {
            "response_id": response_id,
            "requested_at": utc_timestamp(1),
            "body": json.dumps(row.get("records")),
        }
        | defaults
        | row
        for response_id, row in enumerate(rows, 1)
    ]
    return make_df(spark, RESPONSES, response_rows)


def make_json_files_df(spark, contents: list[tuple[date, str]]) -> DataFrame:
    rows = [
        {"file_id": file_id, "ingestion_date": ingestion_date, "content": content}
        for file_id, (ingestion_date, content) in enumerate(contents, 1)
    ]
    return make_df(spark, JSON_FILES, rows)


@contextmanager
def session_settings(spark, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def fail_at_commit(after: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before, or just ``after``, the job's first table commit."""
    original_commit = VersionedTable._commit

    def failing_commit(*args):
        if after:
            original_commit(*args)
        raise RuntimeError("stopped by the test")

    with patch.object(VersionedTable, "_commit", failing_commit):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def run_sql(input_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in RAW_TABLES:
            connection.read_parquet(table.path(input_dir)).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: tuple) -> list[str]:
    """Build a sort key with non-float values first, so rounding error cannot change the order."""
    non_floats = [value for value in row if not isinstance(value, float)]
    floats = [f"{value:.6f}" for value in row if isinstance(value, float)]
    return [
        repr(v.timestamp() if isinstance(v, datetime) else v) for v in non_floats
    ] + floats


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows, expected_rows = (
        sorted(data if isinstance(data, list) else collect_tuples(data), key=_sort_key)
        for data in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def assert_matches_sql(result_df: DataFrame, input_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the DuckDB query; return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(input_dir, sql)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{actual.schema} != {expected.schema}"
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))
    return actual.num_rows


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map each file under ``directory`` to its modification time, to detect unexpected writes."""
    paths = Path(str(directory).removeprefix("file:")).rglob("*")
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def capture_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every checkpoint and table write in the block."""
    plans = []

    def spy_on(cls: type, method_name: str):
        original_method = getattr(cls, method_name)

        def record_plan(self, *args, **kwargs):
            plans.append(physical_plan(self._df if cls is DataFrameWriter else self))
            return original_method(self, *args, **kwargs)

        return patch.object(cls, method_name, record_plan)

    with (
        spy_on(ClassicDataFrame, "checkpoint"),
        spy_on(DataFrameWriter, "parquet"),
        spy_on(DataFrameWriter, "save"),
    ):
        yield plans


def with_read_counter(df: DataFrame):
    """Return a DataFrame with the same rows and an accumulator that counts rows read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
