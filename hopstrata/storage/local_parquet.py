"""Write Parquet with high-cardinality partition columns to a local or mounted disk.

Without its native library, Hadoop spawns a ``chmod`` process for every folder, file and checksum
it creates there, which costs far more than writing one city's rows. Here Spark still distributes
and sorts the rows, but each task writes its files with Arrow.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path
from tempfile import TemporaryDirectory

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    create_map,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType

# The characters that Spark percent-encodes in folder names, and its placeholder for null values.
ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F"#%'*/:=?\[\\\]^{\x7F]"""
NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

_ROW_GROUP_BYTES = 32 * 2**20
# Below this many rows per file, dictionary encoding saves too little space to be worth the time.
_DICTIONARY_ROWS = 1000
_PARTITION_COLUMN = "place"
_SEPARATOR = "\x00"


def write_partitions(
    rows: DataFrame, root: str, keys: Sequence[str], success_marker: str | None = None
) -> None:
    """Write ``rows`` under a new ``root`` with the same folder layout as ``partitionBy(keys)``.

    Every partition value must be valid in a folder name. Each file is written atomically, and a
    retried task overwrites the files of its earlier attempt. If ``success_marker`` is given, an
    empty file with that name is created last.
    """

    def format_partition_value(key: str) -> Column:
        text = make_valid_utf8(col(key).cast("string"))
        return when(text != "", text).otherwise(NULL_PARTITION_NAME)

    data_schema = rows.drop(*keys).schema
    keyed_df = rows.select(
        "*", concat_ws(_SEPARATOR, *map(format_partition_value, keys))
    ).drop(*keys)
    # Rename columns by position because ``mapInArrow`` misparses names with dots or backticks.
    positional_df = keyed_df.toDF(*map(str, range(len(data_schema))), _PARTITION_COLUMN)
    encoded_columns = _encode_null_collections(positional_df)
    # Sort by hash first to avoid most comparisons of partition keys with long common prefixes.
    sorted_df = positional_df.withColumns(encoded_columns).sortWithinPartitions(
        xxhash64(_PARTITION_COLUMN), _PARTITION_COLUMN
    )
    Path(root).mkdir(parents=True)
    with TemporaryDirectory(
        prefix="_drafts-", dir=root, ignore_cleanup_errors=True
    ) as staging_dir:
        write_batches = _task_writer(
            root, staging_dir, list(keys), data_schema.names, list(encoded_columns)
        )
        task_results = sorted_df.mapInArrow(
            write_batches, "n long, again boolean"
        ).collect()
    if any(result.again for result in task_results):
        # Only a retried task that received different rows can have left orphaned files.
        reader = rows.sparkSession.read.schema(data_schema).option(
            "recursiveFileLookup", True
        )
        if reader.parquet(f"file:{root}").count() != sum(
            result.n for result in task_results
        ):
            raise OSError(f"A failed task left rows behind in {root}")
    if success_marker:
        Path(root, success_marker).touch()


def _encode_null_collections(rows: DataFrame) -> dict[str, Column]:
    """Encode each array and map column as a non-null ``value`` and a nullable ``kept`` flag.

    Spark takes quadratic time to convert a run of null arrays or maps to Arrow, so the flag
    carries the nulls instead.
    """
    empty_by_type = {ArrayType: array(), MapType: create_map()}
    encoded_columns = {}
    for field in rows.schema:
        if type(field.dataType) in empty_by_type:
            column = col(field.name)
            value = coalesce(column, empty_by_type[type(field.dataType)]).alias("value")
            encoded_columns[field.name] = struct(
                value, when(column.isNotNull(), True).alias("kept")
            )
    return encoded_columns


def _task_writer(
    root: str,
    staging_dir: str,
    keys: list[str],
    column_names: list[str],
    encoded_columns: list[str],
) -> Callable:
    """Build the per-task writer, as a closure so that executors do not need this package."""
    write_id = uuid.uuid4()

    def split_by_partition(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        *columns, partition_keys = batch.columns
        for index in map(int, encoded_columns):
            value, validity_mask = columns[index].flatten()
            columns[index] = value.filter(
                validity_mask, null_selection_behavior="emit_null"
            )
        runs = pc.run_end_encode(partition_keys)
        data = pa.record_batch(columns, column_names)
        start = 0
        for partition_key, end in zip(
            runs.values.tolist(), runs.run_ends.tolist(), strict=True
        ):
            yield partition_key, data.slice(start, end - start)
            start = end

    def iter_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, num_bytes = [next(batches)], 0
        for batch in batches:
            if (num_bytes := num_bytes + batch.nbytes) > _ROW_GROUP_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, num_bytes = [], 0
            buffer.append(batch)
        yield pa.Table.from_batches(buffer)

    def write_file(path: Path, row_groups: Iterator[pa.Table]) -> int:
        first_group, row_count = next(row_groups), 0
        options = {
            "store_schema": False,
            "use_dictionary": len(first_group) >= _DICTIONARY_ROWS,
        }
        with (
            pa.OSFile(str(path), "wb") as file,
            pa.BufferedOutputStream(file, 2**16) as stream,
            pq.ParquetWriter(stream, first_group.schema, **options) as writer,
        ):
            for group in chain([first_group], row_groups):
                writer.write_table(group)
                row_count += len(group)
        return row_count

    def get_partition_path(partition_key: str) -> Path:
        escaped_values = re.sub(
            ESCAPED_CHARS_PATTERN, lambda match: f"%{ord(match[0]):02X}", partition_key
        ).split(_SEPARATOR)
        return Path(
            root,
            *(
                f"{key}={value}"
                for key, value in zip(keys, escaped_values, strict=True)
            ),
        )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, row_count = TaskContext.get(), 0
        file_name = f"part-{context.partitionId():05d}-{write_id}.snappy.parquet"
        temp_path = Path(
            staging_dir, str(context.partitionId()), str(context.taskAttemptId())
        )
        is_retry = temp_path.parent.exists()
        temp_path.parent.mkdir(exist_ok=True)
        for partition_key, slices in groupby(
            chain.from_iterable(map(split_by_partition, batches)), itemgetter(0)
        ):
            row_count += write_file(
                temp_path, iter_row_groups(map(itemgetter(1), slices))
            )
            folder = get_partition_path(partition_key)
            folder.mkdir(parents=True, exist_ok=True)
            temp_path.replace(folder / file_name)
        yield pa.record_batch({"n": [row_count], "again": [is_retry]})

    return write_batches
