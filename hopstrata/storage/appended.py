"""Append-only partitioned tables with periodic compaction."""

from collections.abc import Collection, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr, pmod
from pyspark.sql.types import StructType

from hopstrata.operators.partitioning import cluster_by, get_shuffle_partitions
from hopstrata.storage.layout import (
    TableLayout,
    collect_partition_folders,
    list_files,
    with_partition_row_number,
)
from hopstrata.storage.versions import VersionedTable
from hopstrata.storage.workspace import checkpoint

MAX_ROWS_PER_FILE = 1_000_000
MAX_APPENDS = 64


class AppendedTable(VersionedTable):
    """A Parquet table with atomic appends and compactions.

    It auto-compacts after ``MAX_APPENDS`` appends, so streaming does not accumulate small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.partition_by = tuple(partition_by)
        super().__init__(
            spark, root, TableLayout(StructType.fromDDL(schema), self.partition_by)
        )

    def read(self, only: Mapping[str, Collection] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the partition values in ``only``."""
        return self._scan(self._current().folders, only)

    def append(self, rows: DataFrame, cluster: bool = True) -> None:
        """Append ``rows``. Disable ``cluster`` to write one file per task and partition."""
        rows = rows.select(*self.layout.schema.names)
        if cluster:
            rows = cluster_by(rows, self.partition_by)
        folders = self._current().folders
        version = self._write_version(rows)
        self._commit(version, [*folders, version])
        if sum("/" not in folder for folder in folders) >= MAX_APPENDS:
            self.compact()

    def compact(self, max_rows: int = MAX_ROWS_PER_FILE) -> DataFrame:
        """Rewrite fragmented partitions as the fewest files of at most ``max_rows`` rows.

        Partitions that are already compact keep their files and are only read for row counts.
        Returns each partition's file count before compaction as ``files_before``.
        """
        files = checkpoint(list_files(self.read(), self.partition_by))
        window = Window.partitionBy(*self.partition_by)
        is_fragmented = count("*").over(window) > ceil(
            F.sum("rows").over(window) / max_rows
        )
        has_oversized_file = F.max("rows").over(window) > max_rows
        self._rewrite(
            files.withColumn("rewrite", is_fragmented | has_oversized_file).filter(
                "rewrite"
            ),
            max_rows,
        )
        return files.groupBy(*self.partition_by).agg(count("*").alias("files_before"))

    def _rewrite(self, files: DataFrame, max_rows: int) -> None:
        """Rewrite ``files``, which must cover complete partitions.

        A row's stored position determines its output file, and a partition's files are assigned to
        consecutive tasks. This parallelizes large partitions while filling all but their last file.
        """
        keys = self.partition_by
        num_tasks = get_shuffle_partitions(self.spark)
        folders = collect_partition_folders(files, depth=len(keys) + 1)
        if not folders:
            return
        numbered_df = with_partition_row_number(
            self._scan(folders), keys, "_position", files
        )
        task_key = (F.hash(*keys) if keys else 0) + expr(
            f"(_position - 1) div {max_rows}"
        )
        output_df = numbered_df.repartitionById(
            num_tasks, pmod(task_key, num_tasks).cast("int")
        ).drop("_position")
        version = self._write_version(output_df, maxRecordsPerFile=max_rows)
        self._commit(
            version, [*sorted(set(self._partition_folders()) - set(folders)), version]
        )

    def _partition_folders(self) -> Iterator[str]:
        """Yield the table's leaf folders, which contain the data files."""
        for folder in self._current().folders:
            if remaining_depth := len(self.partition_by) - folder.count("/"):
                yield from self.folder.glob(folder + "/*=*" * remaining_depth)
            else:
                yield folder
