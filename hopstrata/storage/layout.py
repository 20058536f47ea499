"""Hive-style partitioning that preserves partition values across writes and reads."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import partial, reduce
from threading import Lock
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    length,
    lit,
    octet_length,
    regexp_count,
    sha2,
    split,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from hopstrata.session import run_concurrently
from hopstrata.storage.folder import Folder
from hopstrata.storage.local_parquet import (
    ESCAPED_CHARS_PATTERN,
    NULL_PARTITION_NAME,
    write_partitions,
)

SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# File system limit on the length of a single path component.
MAX_FOLDER_NAME_BYTES = 255

_PARALLEL_LISTING_THRESHOLD_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.threshold"
)
_listing_lock = Lock()

# About 50 MB of paths. Above this, per-file offsets use a shuffle join instead of a broadcast.
MAX_BROADCAST_FILES = 200_000
_FILE_COLUMN = "_file"


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return f"`{name.replace('`', '``')}`"


def _is_invalid_partition_value(key: str, allow_unicode: bool) -> Column:
    """Flag values of column ``key`` that are invalid or ambiguous in a partition folder name."""
    value = col(key)
    max_bytes = MAX_FOLDER_NAME_BYTES - len(f"{key}=".encode())
    forbidden_pattern = r"[\x00}]" if allow_unicode else r"[\x00}\P{ASCII}]"
    num_bytes = octet_length(value)
    num_escapes = regexp_count(value, lit(ESCAPED_CHARS_PATTERN))
    too_long = (num_bytes * 3 > max_bytes) & (num_bytes + 2 * num_escapes > max_bytes)
    return too_long | value.rlike(forbidden_pattern) | (value == NULL_PARTITION_NAME)


def _sha256(value: Column) -> Column:
    return sha2(value, 256)


def full_value_column_name(key: str) -> str:
    return f"_full_{key}"


@contextmanager
def _force_parallel_listing(spark: SparkSession) -> Iterator[None]:
    """Run partition discovery on the executors from the first level with multiple folders.

    By default Spark walks the tree on the driver and, for each folder with over 32 subfolders in
    turn, starts a job with one task per subfolder. On a local disk, the task overhead far exceeds
    the cost of a listing.
    """
    with _listing_lock:
        previous_threshold = spark.conf.get(_PARALLEL_LISTING_THRESHOLD_KEY)
        spark.conf.set(_PARALLEL_LISTING_THRESHOLD_KEY, 1)
        try:
            yield
        finally:
            spark.conf.set(_PARALLEL_LISTING_THRESHOLD_KEY, previous_threshold)


@dataclass(frozen=True)
class TableLayout:
    """A table's declared schema, partition columns and file format.

    Reading with the declared schema avoids partition type inference, so the cities ``007`` and
    ``7`` stay distinct. Strings that are invalid in a folder name are partitioned by their hash,
    with the full value kept in an extra column. Empty strings are read back as null because both
    map to the same partition folder.
    """

    schema: StructType
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    @property
    def _text_keys(self) -> list[str]:
        return [
            key
            for key in self.partition_by
            if self.schema[key].dataType == StringType()
        ]

    @property
    def _many_folders(self) -> bool:
        return self.file_format == "parquet" and bool(self._text_keys)

    def write(
        self, rows: DataFrame, path: str, mark_success: bool = True, **options: object
    ) -> None:
        """Write ``rows`` without repartitioning to ``path``, which must not exist yet.

        ``mark_success`` adds a ``_SUCCESS`` file. ``options`` are passed to Spark's writer.
        """
        folder = Folder(rows.sparkSession, path)
        allow_unicode = folder.allows_unicode_names()
        for key in self._text_keys:
            full_value = when(_is_invalid_partition_value(key, allow_unicode), col(key))
            rows = rows.withColumns(
                {
                    full_value_column_name(key): full_value,
                    key: coalesce(_sha256(full_value), key),
                }
            )
        if self._many_folders and not options and (local_path := folder.local_path()):
            write_partitions(
                rows,
                local_path,
                self.partition_by,
                SUCCESS_MARKER if mark_success else None,
            )
            return
        if not mark_success:
            options[_SUCCESS_MARKER_CONF] = False
        rows.write.partitionBy(*self.partition_by).options(**options).save(
            path, self.file_format
        )

    def read(
        self,
        spark: SparkSession,
        root: str,
        paths: Sequence[str],
        only: Mapping[str, Collection] | None = None,
        scan_per_path: bool = False,
    ) -> DataFrame:
        """Read the folders in ``paths``, using ``root`` as the base path.

        ``only`` maps partition columns to the values to read; other partitions are pruned.
        Spark's planning time is quadratic in the number of partitions in a scan, so
        ``scan_per_path`` scans each path separately. The result then has no ``_metadata`` column.
        """
        path_groups = (
            [[path] for path in paths] if scan_per_path and paths else [list(paths)]
        )
        use_parallel_listing = self._many_folders and Folder(spark, root).local_path()
        with _force_parallel_listing(spark) if use_parallel_listing else nullcontext():
            scans = run_concurrently(
                spark,
                (partial(self._load, spark, root, group) for group in path_groups),
            )
        df = reduce(DataFrame.unionByName, scans)
        for key, values in (only or {}).items():
            filter_values = [lit(value) for value in values]
            if key in self._text_keys:
                filter_values += [_sha256(value) for value in filter_values]
            df = df.filter(col(key).isin(filter_values))
        restored_columns = {
            key: coalesce(full_value_column_name(key), key).alias(key)
            for key in self._text_keys
        }
        return df.select(
            *(
                restored_columns.get(name, quote_identifier(name))
                for name in self.schema.names
            )
        )

    def _load(self, spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
        reader = spark.read.option("basePath", root) if paths else spark.read
        if self.file_format != "text":
            full_value_fields = [
                StructField(full_value_column_name(key), StringType())
                for key in self._text_keys
            ]
            return reader.load(
                paths, self.file_format, StructType([*self.schema, *full_value_fields])
            )
        # The text reader rejects declared partition columns when it finds no files.
        (text_column,) = set(self.schema.names) - set(self.partition_by)
        df = reader.text(paths).withColumnRenamed("value", text_column)
        for key in self.partition_by:
            partition_value = col(key) if key in df.columns else lit(None)
            df = df.withColumn(key, partition_value.cast(self.schema[key].dataType))
        return df

    def with_stored_columns(self, spark: SparkSession, files: Sequence[str]) -> Self:
        """Return this layout extended with any undeclared columns in the Parquet ``files``."""
        if not files:
            return self
        merged_schema = spark.read.option("mergeSchema", True).parquet(*files).schema
        known_columns = {
            *self.schema.names,
            *map(full_value_column_name, self._text_keys),
        }
        extra_fields = [
            merged_schema[name]
            for name in sorted(set(merged_schema.names) - known_columns)
        ]
        return replace(self, schema=StructType([*self.schema, *extra_fields]))


def list_files(scan_df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Return the partition, path and row count (``rows``) of each data file in a Parquet scan."""
    df = scan_df.select(*partition_by, col("_metadata.file_path").alias(_FILE_COLUMN))
    return df.groupBy(*partition_by, _FILE_COLUMN).agg(count("*").alias("rows"))


def collect_partition_folders(files_df: DataFrame, depth: int) -> list[str]:
    """Return the distinct folders from ``list_files``, trimmed to their last ``depth`` components.

    Collecting them to the driver is safe because planning the scan already listed all their files.
    """
    folder = array_join(F.slice(split(_FILE_COLUMN, "/"), -depth - 1, depth), "/")
    return sorted(
        unquote(name) for (name,) in files_df.select(folder).distinct().collect()
    )


def with_partition_row_number(
    scan_df: DataFrame,
    partition_by: Sequence[str],
    output_column: str,
    files_df: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each partition of a Parquet scan, in file and row order.

    Only per-file row counts are sorted, so no task has to process a whole partition. Pass a subset
    of the ``list_files`` output as ``files_df`` to restrict the result to those files.
    """
    paths = scan_df.inputFiles()
    row_index = col("_metadata.row_index")
    if files_df is None:
        prefixes = tuple(f"{key}=" for key in partition_by)
        partitions = {
            tuple(part for part in path.split("/") if part.startswith(prefixes))
            for path in paths
        }
        if len(partitions) == len(paths):
            return scan_df.withColumn(output_column, row_index + 1)
        files_df = list_files(scan_df, partition_by)
    # Part numbers can exceed their five-digit padding, so sort by path length first.
    file_window = Window.partitionBy(*partition_by).orderBy(
        length(_FILE_COLUMN), _FILE_COLUMN
    )
    first_row_number = F.sum("rows").over(file_window) - col("rows") + 1
    offsets_df = files_df.select(_FILE_COLUMN, first_row_number.alias("_first"))
    if len(paths) <= MAX_BROADCAST_FILES:
        offsets_df = broadcast(offsets_df)
    return (
        scan_df.withColumns(
            {_FILE_COLUMN: col("_metadata.file_path"), output_column: row_index}
        )
        .join(offsets_df, _FILE_COLUMN)
        .withColumn(output_column, col("_first") + col(output_column))
        .drop(_FILE_COLUMN, "_first")
    )
