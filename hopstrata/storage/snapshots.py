"""Tables that hold one full snapshot per ingestion date."""

import logging
import uuid
from collections.abc import Collection, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hopstrata.feed import DATE_COLUMN
from hopstrata.operators.partitioning import cluster_by
from hopstrata.storage.folder import Folder
from hopstrata.storage.layout import SUCCESS_MARKER, TableLayout

log = logging.getLogger(__name__)

REPLACED_FOLDER = "_replaced"
_OUTGOING_FOLDER = "_outgoing"


def _partition_name(day: date) -> str:
    return f"{DATE_COLUMN}={day.isoformat()}"


def _parse_partition_dates(names: Iterable[str]) -> list[date]:
    return [
        date.fromisoformat(name.partition(f"{DATE_COLUMN}=")[2].split("/")[0])
        for name in names
    ]


class SnapshotTable:
    """Snapshots in ``<root>/ingestion_date=<date>/``, with optional subpartitions.

    A snapshot is committed only once its folder has a ``_SUCCESS`` marker, so partial output from
    an interrupted job is never read or treated as complete. If an overwrite fails at any point,
    readers see either the old or the new snapshot. A single Spark job can write any number of
    dates. Concurrent writes to the same date are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition_by: tuple[str, ...] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.layout = TableLayout(
            StructType.fromDDL(schema), (DATE_COLUMN, *partition_by), file_format
        )

    def path(self, day: date) -> str:
        return self.folder / _partition_name(day)

    def finished_dates(self) -> list[date]:
        return sorted(self._finished())

    def _finished(self) -> dict[date, str]:
        """Map each committed date to its folder, falling back to ``_outgoing`` mid-overwrite."""
        marker_glob = f"{DATE_COLUMN}=*/{SUCCESS_MARKER}"
        markers = self.folder.glob(
            f"{_OUTGOING_FOLDER}/{marker_glob}"
        ) + self.folder.glob(marker_glob)
        names = [marker.removesuffix(f"/{SUCCESS_MARKER}") for marker in markers]
        return dict(zip(_parse_partition_dates(names), names, strict=True))

    def unfinished_dates(self) -> list[date]:
        """Return the dates that have a partition folder but no committed snapshot."""
        return sorted(
            set(_parse_partition_dates(self.folder.glob(f"{DATE_COLUMN}=*")))
            - set(self.finished_dates())
        )

    def pending(self, dates: Iterable[date]) -> list[date]:
        """Return the ``dates`` that have no committed snapshot, logging the others as skipped."""
        dates = set(dates)
        finished_dates = set(self.finished_dates())
        for day in sorted(dates & finished_dates):
            log.warning("%s is finished already; skipping it", self.path(day))
        return sorted(dates - finished_dates)

    def read(
        self,
        dates: Iterable[date] | None = None,
        only: Mapping[str, Collection] | None = None,
        extra_columns: bool = False,
    ) -> DataFrame:
        """Read the committed snapshots for ``dates`` (all dates by default).

        ``only`` maps partition columns to the values to read; other partitions are pruned.
        ``extra_columns`` includes undeclared columns found in any snapshot, null where missing.
        """
        folders_by_date = self._finished()
        days = sorted(
            folders_by_date if dates is None else folders_by_date.keys() & set(dates)
        )
        names = [folders_by_date[day] for day in days]
        layout = self.layout
        if extra_columns:
            # All files in a snapshot come from the same write, so any one of them gives its schema.
            sample_files = (self.folder.any_file(name, ".parquet") for name in names)
            layout = layout.with_stored_columns(
                self.spark, list(filter(None, sample_files))
            )
        published_paths = [
            self.folder / name for name in names if name.startswith(DATE_COLUMN)
        ]
        scan_per_path = len(layout.partition_by) > 1
        df = layout.read(
            self.spark, self.folder.path, published_paths, only, scan_per_path
        )
        if outgoing_paths := [
            self.folder / name for name in names if not name.startswith(DATE_COLUMN)
        ]:
            outgoing_df = layout.read(
                self.spark, self.folder / _OUTGOING_FOLDER, outgoing_paths, only
            )
            return df.union(outgoing_df) if published_paths else outgoing_df
        return df

    def write_once(self, df: DataFrame, dates: Iterable[date]) -> list[date]:
        """Write the ``dates`` that are not yet committed and return them. First write wins."""
        return self._store(df, self.pending(dates), keep_finished=True)

    def replace(
        self, df: DataFrame, dates: Collection[date] | None = None
    ) -> list[date]:
        """Overwrite the snapshots for ``dates`` (default: all in ``df``) and return those dates.

        A requested date with no rows gets an empty snapshot. Other dates are left unchanged. Row
        order is preserved if the table has no subpartitions.
        """
        return self._store(df, dates, keep_finished=False)

    def _store(
        self, df: DataFrame, dates: Collection[date] | None, keep_finished: bool
    ) -> list[date]:
        if dates is not None:
            if not dates:
                return []
            df = df.filter(col(DATE_COLUMN).isin(list(dates)))
        if len(self.layout.partition_by) > 1:
            df = cluster_by(df, self.layout.partition_by)
        with self.folder.staging() as staging_dir:
            self.layout.write(df, self.folder / staging_dir)
            staged_dates = _parse_partition_dates(
                self.folder.glob(f"{staging_dir}/{DATE_COLUMN}=*")
            )
            for day in set(dates or ()) - set(staged_dates):
                self.folder.make(f"{staging_dir}/{_partition_name(day)}")
            # A concurrent run may have committed a date while this one was writing.
            dates_to_publish = (
                self.pending(dates)
                if keep_finished
                else sorted(set(dates or staged_dates))
            )
            for day in dates_to_publish:
                self._publish(staging_dir, day)
        return dates_to_publish

    def _publish(self, staging_dir: str, day: date) -> None:
        """Move a staged snapshot into place, archiving any previous one where readers ignore it."""
        name = _partition_name(day)
        outgoing_name = f"{_OUTGOING_FOLDER}/{_partition_name(day)}"
        self.folder.write_text(f"{staging_dir}/{name}/{SUCCESS_MARKER}")
        if self.folder.exists(f"{name}/{SUCCESS_MARKER}"):
            self._retire(outgoing_name, day)
            self.folder.make(_OUTGOING_FOLDER)
            self.folder.move(name, outgoing_name)
        else:
            self._retire(name, day)
        self.folder.move(f"{staging_dir}/{name}", name)
        self._retire(outgoing_name, day)

    def _retire(self, name: str, day: date) -> None:
        if self.folder.exists(name):
            self.folder.make(REPLACED_FOLDER)
            self.folder.move(
                name, f"{REPLACED_FOLDER}/{day.isoformat()}-{uuid.uuid4().hex}"
            )
