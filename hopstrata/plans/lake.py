"""Storage layout of the data lake's layers, and the outcomes of pipeline steps."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    struct,
    timestamp_seconds,
    to_json,
    unix_date,
    xxhash64,
)

from hopstrata.feed import (
    DATE_COLUMN,
    RETAINED_FIELDS,
    LOCATION_KEYS,
    string_columns_ddl,
)
from hopstrata.operators.conform import SECONDS_PER_DAY
from hopstrata.operators.joins import salted_join
from hopstrata.operators.ordering import with_running_total
from hopstrata.plans.reports import Report
from hopstrata.sources.tables import RESPONSES
from hopstrata.storage.appended import AppendedTable
from hopstrata.storage.records import ORIGIN, ORIGIN_TYPE, RecordTable, build_origin
from hopstrata.storage.snapshots import SnapshotTable
from hopstrata.storage.workspace import new_scratch_path, materialize_to_parquet

log = logging.getLogger(__name__)

SILVER_SCHEMA = f"{string_columns_ddl(RETAINED_FIELDS)}, {DATE_COLUMN} date"
_RECORD_NUMBERS_PER_DAY = 10**12


class Lake:
    """The data lake tables under one root directory::

        responses/                                            the log of all requests to the feed
        bronze/ingestion_date=D/                              raw records as JSON Lines
        silver/ingestion_date=D/country=C/state=S/city=T/     conformed records as Parquet
        gold/<report>/ingestion_date=D/                       sorted reports as Parquet

    Use fewer ``silver_partitions`` columns to avoid small files when cities have few rows per day.
    """

    def __init__(
        self,
        spark: SparkSession,
        root_dir: str,
        silver_partitions: tuple[str, ...] = LOCATION_KEYS,
    ):
        self.spark = spark
        self.folder = str(root_dir)
        self.silver_partitions = silver_partitions
        self.responses = AppendedTable(
            spark, f"{root_dir}/responses", RESPONSES.schema, [DATE_COLUMN]
        )
        self.bronze = RecordTable(spark, f"{root_dir}/bronze")
        self.silver = self.table("silver", SILVER_SCHEMA, silver_partitions)

    def gold(self, report: Report) -> SnapshotTable:
        return self.table(f"gold/{report.name}", report.stored_schema)

    def snapshots(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the silver layer in the schema expected by the history, matching and map jobs.

        These jobs deduplicate ids by ``record_no``, which follows ingestion order: by page or file,
        then by position within it. ``fetched_at`` is the request timestamp, or the start of the UTC
        day for delivered files. Rows without origin metadata are ordered by a hash of their values.
        """
        schema = f"{SILVER_SCHEMA}, {ORIGIN} {ORIGIN_TYPE}"
        silver_table = self.table("silver", schema, self.silver_partitions)
        fallback_origin = build_origin(
            lit(""), xxhash64(to_json(struct(*RETAINED_FIELDS))), lit(1)
        )
        silver = silver_table.read(dates).withColumn(
            ORIGIN, coalesce(ORIGIN, fallback_origin)
        )
        records = silver.select(*RETAINED_FIELDS, DATE_COLUMN, f"{ORIGIN}.*")
        part_keys = ["source", "part"]
        part_sizes = materialize_to_parquet(
            records.groupBy(DATE_COLUMN, *part_keys).agg(
                F.max("element_no").alias("size")
            )
        )
        end_offsets = with_running_total(
            part_sizes, [DATE_COLUMN], part_keys, "size", "end"
        )
        epoch_day = unix_date(DATE_COLUMN).cast("long")
        midnight = timestamp_seconds(epoch_day * SECONDS_PER_DAY)
        return salted_join(records, end_offsets, [DATE_COLUMN, *part_keys]).select(
            *RETAINED_FIELDS,
            DATE_COLUMN,
            (
                epoch_day * _RECORD_NUMBERS_PER_DAY + expr("end - size + element_no")
            ).alias("record_no"),
            coalesce("fetched_at", midnight).alias("fetched_at"),
        )

    def table(
        self,
        name: str,
        schema: str,
        partition_by: tuple[str, ...] = (),
        file_format: str = "parquet",
    ) -> SnapshotTable:
        """Return the date-partitioned table ``name`` in this lake."""
        return SnapshotTable(
            self.spark, f"{self.folder}/{name}", schema, partition_by, file_format
        )


def create_lake(
    spark: SparkSession, silver_partitions: tuple[str, ...] = LOCATION_KEYS
) -> Lake:
    """Create an empty lake in the shared scratch directory."""
    return Lake(spark, new_scratch_path(spark, "lake"), silver_partitions)


class Status(StrEnum):
    WRITTEN = "written"
    SKIPPED = "skipped"
    FAILED = "failed"
    NOT_RUN = "not_run"


@dataclass(frozen=True)
class Outcome:
    """The result of one step for one date. A failure on one date never stops the others."""

    status: Status
    error: str | None = None

    @property
    def finished(self) -> bool:
        """Whether the next step has a snapshot to read."""
        return self.status in (Status.WRITTEN, Status.SKIPPED)


WRITTEN = Outcome(Status.WRITTEN)
SKIPPED = Outcome(Status.SKIPPED)
NOT_RUN = Outcome(Status.NOT_RUN)


def log_failure(layer: str, day: date, error: str) -> Outcome:
    """Log that a layer could not be written for ``day`` and return a failed outcome."""
    log.error("No %s for %s: %s", layer, day, error)
    return Outcome(Status.FAILED, error)
