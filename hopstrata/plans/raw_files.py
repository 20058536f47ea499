"""Ingest files into tables separate from the daily bronze table, quarantining malformed input.

Rejected data is written first, so the quarantine is always present for a completed date.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, split

from hopstrata.feed import DATE_COLUMN, FEED_FIELDS, string_columns_ddl
from hopstrata.functions.json_text import object_count, to_single_line
from hopstrata.operators.partitioning import cluster_by
from hopstrata.plans.lake import Lake
from hopstrata.sources.records import parse_csv_records, explode_array

_LINE_FORMAT = '{"file_id":%s,"element_no":%s,"record":%s}'


class JsonLinesBronze:
    """Bronze table of JSON array files converted to JSON Lines, which Spark can split across tasks.

    Each line wraps the record's source text with its ``file_id`` and ``element_no``.
    """

    def __init__(self, lake: Lake):
        self.lines = lake.table(
            "bronze_files", f"{DATE_COLUMN} date, line string", file_format="text"
        )
        self.quarantine = lake.table(
            "quarantine/json_files", f"file_id long, {DATE_COLUMN} date, content string"
        )

    def land(self, files: DataFrame, dates: Collection[date]) -> list[date]:
        """Convert the files for any pending ``dates`` and return the dates written."""
        line = format_string(
            _LINE_FORMAT, "file_id", "element_no", to_single_line(col("record"))
        )
        lines = explode_array(files, "content").select(DATE_COLUMN, line.alias("line"))
        malformed_files = files.filter(object_count(col("content")).isNull())
        pending_dates = self.lines.pending(dates)
        self.quarantine.replace(
            cluster_by(malformed_files, [DATE_COLUMN]), pending_dates
        )
        return self.lines.write_once(lines, pending_dates)

    def read(self) -> DataFrame:
        """Return the converted records with their source file ID and array position."""
        # The split yields three key/value pairs; the last value includes the wrapper's closing brace.
        parts = self.lines.read().withColumn("parts", split("line", "[:,]", 6))
        return parts.selectExpr(
            "bigint(parts[1]) AS file_id",
            "int(parts[3]) AS element_no",
            DATE_COLUMN,
            "left(parts[5], length(parts[5]) - 1) AS record",
        )


class CsvBronze:
    """Bronze table of CSV rows conformed to the feed schema, regardless of the source columns."""

    def __init__(self, lake: Lake):
        self.records = lake.table(
            "bronze_csv",
            f"file_id long, {DATE_COLUMN} date, {string_columns_ddl(FEED_FIELDS)}",
        )
        self.quarantine = lake.table(
            "quarantine/csv_rows",
            f"file_id long, {DATE_COLUMN} date, row_no int, line string",
        )

    def land(self, files: DataFrame, dates: Collection[date]) -> list[date]:
        """Ingest the files for any pending ``dates`` and return the dates written."""
        parsed_rows = parse_csv_records(files)
        pending_dates = self.records.pending(dates)
        self.set_ragged_aside(parsed_rows, pending_dates)
        valid_rows = parsed_rows.filter(~col("ragged")).select(
            "file_id", DATE_COLUMN, *FEED_FIELDS
        )
        return self.records.write_once(valid_rows, pending_dates)

    def set_ragged_aside(self, parsed_rows: DataFrame, dates: Collection[date]) -> None:
        """Quarantine the rows flagged as ragged by ``parse_csv_records``, with their file metadata."""
        ragged_rows = parsed_rows.filter("ragged").drop(
            "ragged", "record", *FEED_FIELDS
        )
        self.quarantine.replace(cluster_by(ragged_rows, [DATE_COLUMN]), dates)

    def read(self) -> DataFrame:
        return self.records.read()
