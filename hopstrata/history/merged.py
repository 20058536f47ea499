"""Incremental tables that merge each snapshot once and never need to reprocess it."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    lag,
    lit,
    max_by,
    size,
    struct,
    when,
)

from hopstrata.feed import (
    DATE_COLUMN,
    RETAINED_FIELDS,
    LOCATION_KEYS,
    string_columns_ddl,
)
from hopstrata.operators.calendar import (
    snapshot_dates,
    with_calendar,
    with_previous_count,
)
from hopstrata.operators.conform import conform_location, with_ingestion_date
from hopstrata.operators.counts import count_by
from hopstrata.operators.listings import VALUE_FIELDS, daily_listings, top_row_per_group
from hopstrata.storage.keyed import DELETED, KeyedTable
from hopstrata.storage.snapshots import SnapshotTable
from hopstrata.storage.workspace import cached


class SnapshotMergeTable(ABC):
    """A keyed table that records its merged dates in the same commit as its rows."""

    accepts_late_snapshots = False

    def __init__(self, table: KeyedTable):
        self.table = table

    def read(self) -> DataFrame:
        return self.table.read()

    def merged_dates(self) -> list[date]:
        return sorted(map(date.fromisoformat, self.table.applied()))

    def merge(self, snapshots: DataFrame) -> list[date]:
        """Merge all unprocessed dates in ``snapshots`` in one batch and return those dates."""
        merged_dates = self.merged_dates()
        new_snapshots = snapshots.filter(~col(DATE_COLUMN).isin(merged_dates))
        dates = snapshot_dates(new_snapshots)
        if (
            dates
            and merged_dates
            and dates[0] < merged_dates[-1]
            and not self.accepts_late_snapshots
        ):
            raise ValueError(
                f"Cannot merge {dates[0]} after {merged_dates[-1]}; build a new table"
            )
        if dates:
            self._merge(
                new_snapshots, dates, merged_dates[-1] if merged_dates else None
            )
        return dates

    @abstractmethod
    def _merge(
        self, snapshots: DataFrame, dates: Sequence[date], last_merged: date | None
    ) -> None:
        """Commit the snapshots for ``dates``. ``last_merged`` is the latest date already merged."""


def _to_iso_dates(dates: Sequence[date]) -> list[str]:
    return [day.isoformat() for day in dates]


class CurrentDirectory(SnapshotMergeTable):
    """Every listing ever seen, with its latest values. Removed listings are soft-deleted."""

    accepts_late_snapshots = True

    def __init__(self, spark: SparkSession, root: str):
        schema = (
            f"{string_columns_ddl(RETAINED_FIELDS)}, "
            "first_seen date, last_seen date, snapshots_seen long, listed boolean"
        )
        super().__init__(KeyedTable(spark, root, schema, ["id"], buckets=1))

    def _merge(
        self, snapshots: DataFrame, dates: Sequence[date], last_merged: date | None
    ) -> None:
        values = struct(*VALUE_FIELDS)
        incoming = snapshots.filter(col("id").isNotNull()).select(
            *RETAINED_FIELDS,
            "record_no",
            DATE_COLUMN,
            col(DATE_COLUMN).alias("first_seen"),
            col(DATE_COLUMN).alias("last_seen"),
        )
        # collect_set avoids a second shuffle, and its size is bounded by the number of new dates.
        snapshots_seen = coalesce(F.max("snapshots_seen"), lit(0)) + size(
            collect_set(DATE_COLUMN)
        )
        listings = (
            incoming.unionByName(self.read(), allowMissingColumns=True)
            .groupBy("id")
            .agg(
                max_by(values, struct("last_seen", "record_no")).alias("_values"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                snapshots_seen.alias("snapshots_seen"),
            )
        )
        is_listed = col("last_seen") == max(dates[-1], last_merged or date.min)
        # A full snapshot updates nearly every row, so overwrite the whole table.
        self.table.replace(
            listings.select("*", "_values.*", is_listed.alias("listed")),
            _to_iso_dates(dates),
        )


class VersionHistory(SnapshotMergeTable):
    """SCD Type 2 history: one row per listing and run of consecutive snapshots with equal values.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null while
    current). The keyed table stores only each listing's latest version. Superseded versions are
    archived in ``earlier`` under the date of their merge, and later merges never read them.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = f"{string_columns_ddl(RETAINED_FIELDS)}, version_no int, valid_from date, valid_to date"
        # A full snapshot contains every id, so bucketing would not reduce I/O.
        super().__init__(KeyedTable(spark, f"{root}/last", schema, ["id"], buckets=1))
        self.earlier = SnapshotTable(
            spark, f"{root}/earlier", f"{schema}, {DATE_COLUMN} date"
        )

    def read(self) -> DataFrame:
        return self.table.read().unionByName(
            self.earlier.read(self.merged_dates()).drop(DATE_COLUMN)
        )

    def as_of(self, day: date) -> DataFrame:
        """Return the listings as of the latest snapshot on or before ``day``."""
        return self.read().filter(self._valid_on(lit(day))).select(*RETAINED_FIELDS)

    def restore(self) -> DataFrame:
        """Rebuild the listings of every merged snapshot from the version history alone."""
        dates = lit(self.merged_dates()).cast("array<date>")
        valid_dates = explode(F.filter(dates, self._valid_on))
        return self.read().select(valid_dates.alias(DATE_COLUMN), *RETAINED_FIELDS)

    @staticmethod
    def _valid_on(day: Column) -> Column:
        not_expired = col("valid_to").isNull() | (day < col("valid_to"))
        return (col("valid_from") <= day) & not_expired

    def _merge(
        self, snapshots: DataFrame, dates: Sequence[date], last_merged: date | None
    ) -> None:
        values = struct(*VALUE_FIELDS).alias("_values")
        # Incoming rows and open stored versions are both valid until the next snapshot.
        incoming = with_calendar(daily_listings(snapshots), dates).select(
            "id",
            values,
            col(DATE_COLUMN).alias("valid_from"),
            col("next_date").alias("valid_to"),
        )
        stored = self.table.read().select(
            "id",
            values,
            "valid_from",
            coalesce("valid_to", lit(dates[0])).alias("valid_to"),
            struct("version_no", "valid_to").alias("_stored"),
        )
        id_window = Window.partitionBy("id").orderBy("valid_from")
        is_same_version = (lag("valid_to").over(id_window) == col("valid_from")) & (
            lag("_values").over(id_window) == col("_values")
        )
        version_increment = coalesce(
            "_stored.version_no", when(is_same_version, 0).otherwise(1)
        )
        versions = (
            incoming.unionByName(stored, allowMissingColumns=True)
            .withColumn("_step", version_increment)
            .withColumn("version_no", F.sum("_step").over(id_window).cast("int"))
            .withColumn("_last_no", F.max("version_no").over(Window.partitionBy("id")))
            .groupBy("id", "version_no", "_last_no", "_values")
            .agg(
                F.min("valid_from").alias("valid_from"),
                max_by("valid_to", "valid_from").alias("valid_to"),
                bool_or(col("_stored").isNotNull()).alias("_was_stored"),
                F.max("_stored.valid_to").alias("_stored_to"),
            )
        )
        is_unchanged = col("_was_stored") & col("_stored_to").eqNullSafe(
            col("valid_to")
        )
        is_latest = col("version_no") == col("_last_no")
        with cached(
            versions.filter(~(is_latest & is_unchanged)).select("*", "_values.*")
        ) as changed:
            # Archived versions become visible only after the keyed table commits the dates.
            superseded = changed.filter(~is_latest).select(*self.table.columns)
            self.earlier.replace(with_ingestion_date(superseded, dates[-1]), dates)
            self.table.merge(changed.filter(is_latest), _to_iso_dates(dates))


class CityCounts(SnapshotMergeTable):
    """The latest count ``n`` per city, maintained incrementally by merging only changed counts.

    ``changes`` is the change log, by snapshot date.
    """

    def __init__(self, spark: SparkSession, root: str):
        location_ddl = string_columns_ddl(LOCATION_KEYS)
        counts = KeyedTable(
            spark, f"{root}/counts", f"{location_ddl}, n long", LOCATION_KEYS, buckets=1
        )
        super().__init__(counts)
        log_schema = f"{DATE_COLUMN} date, {location_ddl}, old_n long, new_n long, operation string"
        self.changes = SnapshotTable(spark, f"{root}/changes", log_schema)

    def _merge(
        self, snapshots: DataFrame, dates: Sequence[date], last_merged: date | None
    ) -> None:
        counts = count_by(conform_location(snapshots), [DATE_COLUMN, *LOCATION_KEYS])
        calendar = dates
        if last_merged:
            counts = counts.unionByName(with_ingestion_date(self.read(), last_merged))
            calendar = [last_merged, *dates]
        old_n = coalesce("previous_n", lit(0))
        new_n = col("n")
        operation = (
            when(old_n == 0, "insert").when(new_n == 0, "delete").otherwise("update")
        )
        changed_counts = with_previous_count(counts, LOCATION_KEYS, calendar).filter(
            old_n != new_n
        )
        log_columns = [
            old_n.alias("old_n"),
            new_n.alias("new_n"),
            operation.alias("operation"),
        ]
        # Write the log first: if the job fails between the writes, a retry rewrites the same dates.
        self.changes.replace(
            changed_counts.select(DATE_COLUMN, *LOCATION_KEYS, *log_columns), dates
        )

        latest_counts = top_row_per_group(
            self.changes.read(dates), LOCATION_KEYS, [DATE_COLUMN]
        ).withColumnRenamed("new_n", "n")
        self.table.merge(
            latest_counts.withColumn(DELETED, col("n") == 0), _to_iso_dates(dates)
        )
