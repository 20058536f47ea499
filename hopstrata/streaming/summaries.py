"""Streaming jobs that maintain small summary tables: city report, error alerts and file status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    octet_length,
    sha2,
    window,
)

from hopstrata.feed import DATE_COLUMN, LOCATION_KEYS, string_columns_ddl
from hopstrata.functions.json_text import object_count
from hopstrata.operators.calendar import snapshot_dates
from hopstrata.operators.conform import conform_location
from hopstrata.operators.counts import count_by, with_share
from hopstrata.operators.joins import find_new_rows
from hopstrata.operators.partitioning import repartition_for_parallelism
from hopstrata.sources.web_feed import HTTP_OK
from hopstrata.storage.appended import AppendedTable
from hopstrata.storage.keyed import KeyedTable
from hopstrata.storage.workspace import cached
from hopstrata.streaming.job import StreamJob

# A window is flagged when its failure rate is at least 1 / ALERT_RATE_DENOMINATOR.
ALERT_RATE_DENOMINATOR = 5


class CityReport(StreamJob):
    """Maintain each city's daily count and percentage share from a stream of snapshot rows."""

    output_mode = "update"
    _KEY = (DATE_COLUMN, *LOCATION_KEYS)

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(base_path)
        schema = f"{DATE_COLUMN} date, {string_columns_ddl(LOCATION_KEYS)}, n long, pct double"
        self.table = KeyedTable(
            spark, f"{base_path}/report", schema, self._KEY, bucket_by=[DATE_COLUMN]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return count_by(conform_location(stream_df), self._KEY)

    def absorb(self, batch_df: DataFrame) -> None:
        """Upsert counts and recompute every city's share on those dates, as the totals changed."""
        with cached(batch_df) as updates_df:
            existing_df = self.table.lookup(updates_df).drop("pct")
            # Running counts only increase, so the maximum is the latest value.
            counts_df = (
                existing_df.unionByName(updates_df)
                .groupBy(*self._KEY)
                .agg(F.max("n").alias("n"))
            )
            self.table.merge(with_share(counts_df, [DATE_COLUMN]))

    def read(self) -> DataFrame:
        return self.table.read()


class ErrorWindows(StreamJob):
    """Track the web feed's failure rate over sliding windows of its response stream."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        length: str = "10 minutes",
        slide: str = "5 minutes",
    ):
        super().__init__(base_path)
        self._window = window("requested_at", length, slide)
        schema = (
            "window_start timestamp, window_end timestamp, "
            "requests long, failures long, mean_ms double, alert boolean"
        )
        self.table = KeyedTable(
            spark, f"{base_path}/windows", schema, ["window_start"], buckets=1
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy(self._window).agg(
            count("*").alias("requests"),
            count_if(~col("http_status").eqNullSafe(HTTP_OK)).alias("failures"),
            avg("elapsed_ms").alias("mean_ms"),
        )

    def absorb(self, batch_df: DataFrame) -> None:
        derived_cols = {
            "window_start": col("window.start"),
            "window_end": col("window.end"),
            "alert": col("failures") * ALERT_RATE_DENOMINATOR >= col("requests"),
        }
        with cached(batch_df.withColumns(derived_cols)) as updates_df:
            self.table.merge(updates_df)

    def read(self) -> DataFrame:
        return self.table.read()


class FileMonitor(StreamJob):
    """Track daily volume, malformed files and duplicates in a stream of JSON array files.

    ``ledger`` stores one metadata row per file, so file content is never read or shuffled twice.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(base_path)
        ledger_schema = (
            f"file_id long, {DATE_COLUMN} date, digest string, bytes int, records int"
        )
        self.ledger = AppendedTable(
            spark, f"{base_path}/ledger", ledger_schema, [DATE_COLUMN]
        )
        status_schema = (
            f"{DATE_COLUMN} date, files long, total_bytes long, broken_files long, empty_files long, "
            "records long, repeated_files long"
        )
        self.status = KeyedTable(
            spark, f"{base_path}/status", status_schema, [DATE_COLUMN], buckets=1
        )

    def absorb(self, batch_df: DataFrame) -> None:
        file_stats_df = repartition_for_parallelism(batch_df).select(
            "file_id",
            DATE_COLUMN,
            sha2("content", 256).alias("digest"),
            octet_length("content").alias("bytes"),
            object_count(col("content")).alias("records"),
        )
        with cached(file_stats_df) as files_df:
            partition_filter = {DATE_COLUMN: snapshot_dates(files_df)}
            self.ledger.append(
                find_new_rows(files_df, self.ledger.read(partition_filter), ["file_id"])
            )
        status_df = (
            self.ledger.read(partition_filter)
            .groupBy(DATE_COLUMN)
            .agg(
                count("*").alias("files"),
                F.sum("bytes").alias("total_bytes"),
                count_if(col("records").isNull()).alias("broken_files"),
                count_if(col("records") == 0).alias("empty_files"),
                coalesce(F.sum("records"), lit(0)).alias("records"),
                (count("*") - count_distinct("digest")).alias("repeated_files"),
            )
        )
        self.status.merge(status_df)

    def read(self) -> DataFrame:
        return self.status.read()
