"""Raw input tables for the predefined queries, each stored at ``<data_dir>/<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hopstrata.feed import DATE_COLUMN, FEED_FIELDS, string_columns_ddl

# A backlog is processed in micro-batches of this size, each committed independently.
MAX_BYTES_PER_BATCH = 256 * 2**30


@dataclass(frozen=True)
class RawTable:
    """A Parquet file or directory with an explicit schema."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a stream that processes each file once."""
        reader = spark.readStream.schema(self.schema)
        # The file stream source rejects a single file path, but accepts a glob that matches one.
        pattern = f"{data_dir}/{{{self.name}}}.parquet"
        return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(pattern)


# Full daily snapshots of the feed, one row per record.
SNAPSHOTS = RawTable(
    "brewery_snapshots",
    f"record_no long, {DATE_COLUMN} date, fetched_at timestamp, {string_columns_ddl(FEED_FIELDS)}",
)

# Responses from the paginated web feed, one row per request.
RESPONSES = RawTable(
    "api_responses",
    f"response_id long, {DATE_COLUMN} date, run_no int, page long, attempt int, "
    "requested_at timestamp, elapsed_ms int, http_status int, body string",
)

# Stored JSON array files, one row per file.
JSON_FILES = RawTable(
    "bronze_files", f"file_id long, {DATE_COLUMN} date, content string"
)

# CSV files from other providers, one row per file.
CSV_FILES = RawTable("csv_files", f"file_id long, {DATE_COLUMN} date, content string")

# Individual records fetched between snapshots, one JSON line each.
LINES = RawTable(
    "bronze_lines",
    "line_id long, fetched_at timestamp, landed_at timestamp, record string",
)
