"""Snapshot date utilities.

There is at most one snapshot per calendar day, regardless of data volume. This makes it safe to
collect and broadcast any DataFrame with one row per snapshot.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, lit, struct, when

from hopstrata.feed import DATE_COLUMN
from hopstrata.session import create_local_dataframe

_CALENDAR_SCHEMA = (
    f"{DATE_COLUMN} date, snapshot_no int, previous_date date, next_date date"
)


def snapshot_dates(df: DataFrame) -> list[date]:
    """Return the distinct ingestion dates in ``df``, in ascending order."""
    return sorted(day for (day,) in df.select(DATE_COLUMN).distinct().collect())


def with_calendar(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Add ``snapshot_no`` (0-based), ``previous_date`` and ``next_date`` based on ``dates``."""
    padded = [None, *dates, None]
    calendar_rows = [(day, i, padded[i], padded[i + 2]) for i, day in enumerate(dates)]
    return df.join(
        broadcast(
            create_local_dataframe(df.sparkSession, calendar_rows, _CALENDAR_SCHEMA)
        ),
        DATE_COLUMN,
    )


def with_previous_count(
    counts: DataFrame, keys: Sequence[str], dates: Sequence[date]
) -> DataFrame:
    """Return each group's count ``n`` along with ``previous_n`` from the previous snapshot.

    A group present in only one of the two snapshots gets a count of 0 in the other.
    ``previous_n`` is null on the first date.
    """
    is_first_snapshot = col("previous_date").isNull()
    current_row = struct(
        DATE_COLUMN,
        "n",
        when(~is_first_snapshot, lit(0).cast("long")).alias("previous_n"),
    )
    next_row = struct(
        col("next_date").alias(DATE_COLUMN),
        lit(0).cast("long").alias("n"),
        col("n").alias("previous_n"),
    )
    return (
        with_calendar(counts, dates)
        .select(*keys, inline(array(current_row, next_row)))
        .filter(col(DATE_COLUMN).isNotNull())
        .groupBy(DATE_COLUMN, *keys)
        .agg(F.sum("n").alias("n"), F.sum("previous_n").alias("previous_n"))
    )
