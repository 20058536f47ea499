"""Date-partitioned JSON Lines storage for raw records and their ingestion metadata."""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    regexp_extract,
    replace,
    struct,
    substr,
    substring_index,
    timestamp_micros,
    when,
)

from hopstrata.feed import DATE_COLUMN
from hopstrata.storage.snapshots import SnapshotTable

ORIGIN = "_origin"
ORIGIN_TYPE = (
    "struct<source: string, part: long, element_no: long, fetched_at: timestamp>"
)

_ENVELOPE_PREFIX_PATTERN = r'\A\{"source":"\w+","part":-?\d+,"element_no":\d+,"fetched_micros":[\w-]+,"record":'
_ENVELOPE_EXPR = f"""concat(
    '{{"source":"', {ORIGIN}.source, '","part":', {ORIGIN}.part,
    ',"element_no":', {ORIGIN}.element_no,
    ',"fetched_micros":', coalesce(string(unix_micros({ORIGIN}.fetched_at)), 'null'),
    ',"record":', record, '}}')"""


def build_origin(
    source: Column, part: Column, element_no: Column, fetched_at: Column | None = None
) -> Column:
    """Build the ``ORIGIN`` struct: source type, page or file, position in it, and request time."""
    return (
        struct(source, part, element_no, lit(fetched_at))
        .cast(ORIGIN_TYPE)
        .alias(ORIGIN)
    )


class RecordTable(SnapshotTable):
    """A table of raw records: a date, the single-line ``record`` text and an optional ``ORIGIN``.

    Each line holds the unmodified record, either bare or in a JSON envelope with its origin.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark, root, f"{DATE_COLUMN} date, line string", file_format="text"
        )

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        line, prefix = col("line"), col("head")
        source, part, element_no, micros = (
            substring_index(substring_index(prefix, ",", position), ":", -1)
            for position in range(1, 5)
        )
        # Avoid failed casts (each throws an exception) and character counts (each scans the line).
        fetched_at = when(micros != "null", timestamp_micros(micros.try_cast("long")))
        origin = build_origin(replace(source, lit('"')), part, element_no, fetched_at)
        start = octet_length(prefix) + 1
        payload = substr(line.cast("binary"), start, octet_length(line) - start).cast(
            "string"
        )
        lines_df = (
            super()
            .read(dates)
            .withColumn("head", regexp_extract(line, _ENVELOPE_PREFIX_PATTERN, 0))
        )
        return lines_df.select(
            DATE_COLUMN,
            when(prefix != "", payload).otherwise(line).alias("record"),
            when(prefix != "", origin).alias(ORIGIN),
        )

    def _store(
        self, df: DataFrame, dates: Collection[date] | None, keep_finished: bool
    ) -> list[date]:
        line_expr = _ENVELOPE_EXPR if ORIGIN in df.columns else "record"
        return super()._store(
            df.selectExpr(DATE_COLUMN, f"{line_expr} AS line"), dates, keep_finished
        )
