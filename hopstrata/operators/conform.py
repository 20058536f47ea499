"""Conform DataFrames to a declared schema. Unlike Spark's methods, these reject unknown columns."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_from_unix_date, floor, lit, unix_seconds

from hopstrata.feed import (
    DATE_COLUMN,
    DROPPED_FIELDS,
    FEED_FIELDS,
    RETAINED_FIELDS,
    LOCATION_KEYS,
)
from hopstrata.functions.text import null_if_empty

SECONDS_PER_DAY = 86_400


class MissingFieldsError(ValueError):
    """Raised when required fields are missing."""

    def __init__(self, fields: Iterable[str]):
        self.fields = tuple(fields)
        super().__init__(f"missing fields: {', '.join(self.fields)}")


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingFieldsError`` listing every missing column."""
    existing_columns = set(df.columns)
    if missing := [name for name in columns if name not in existing_columns]:
        raise MissingFieldsError(missing)
    return df


def cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast the specified columns, leaving all others unchanged."""
    current_types = dict(require_columns(df, target_types).dtypes)
    casts = {
        name: dtype
        for name, dtype in target_types.items()
        if current_types[name] != dtype
    }
    return df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in casts.items()}
    )


def drop_columns(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return require_columns(df, columns).drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so two names can be swapped."""
    return require_columns(df, mapping).toDF(
        *(mapping.get(name, name) for name in df.columns)
    )


def with_ingestion_date(df: DataFrame, ingestion_date: date | Column) -> DataFrame:
    """Set the ingestion date of every row."""
    return df.withColumn(DATE_COLUMN, lit(ingestion_date))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    seconds = unix_seconds(timestamp)
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))


def conform_location(df: DataFrame) -> DataFrame:
    """Convert an empty country, state or city to null, as a partitioned write does."""
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            name: null_if_empty(col(name))
            for name in LOCATION_KEYS
            if name in existing_columns
        }
    )


def conform_feed(df: DataFrame) -> DataFrame:
    """Conform feed rows to the silver schema. Columns not declared by the feed pass through."""
    typed_df = cast_columns(
        require_columns(df, FEED_FIELDS), dict.fromkeys(RETAINED_FIELDS, "string")
    )
    return conform_location(drop_columns(typed_df, DROPPED_FIELDS))
