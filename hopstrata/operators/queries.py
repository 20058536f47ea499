"""Standalone queries for each conforming and reporting step, run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hopstrata.feed import (
    DATE_COLUMN,
    DROPPED_FIELDS,
    FEED_FIELDS,
    RETAINED_FIELDS,
    LOCATION_KEYS,
    STATE_KEYS,
)
from hopstrata.operators import conform, counts
from hopstrata.sources.tables import LINES, SNAPSHOTS


def _daily_counts(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return counts.count_by(
        conform.conform_feed(SNAPSHOTS.read(spark, data_dir)), [DATE_COLUMN, *keys]
    )


def checked_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshots with their stored schema and validate that it has every feed field."""
    return conform.require_columns(
        spark.read.parquet(SNAPSHOTS.path(data_dir)), FEED_FIELDS
    )


def snapshots_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots with the record number, date and retained fields cast to string."""
    column_types = dict.fromkeys(("record_no", DATE_COLUMN, *RETAINED_FIELDS), "string")
    return conform.cast_columns(SNAPSHOTS.read(spark, data_dir), column_types)


def snapshots_without_dropped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots without the two fields excluded from the silver layer."""
    return conform.drop_columns(SNAPSHOTS.read(spark, data_dir), DROPPED_FIELDS)


def dated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records with a UTC ingestion date derived from ``landed_at``."""
    return conform.with_ingestion_date(
        LINES.read(spark, data_dir), conform.utc_date(col("landed_at"))
    )


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by day and brewery type."""
    return _daily_counts(spark, data_dir, "brewery_type")


def count_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by day and city."""
    return _daily_counts(spark, data_dir, *LOCATION_KEYS)


def count_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by day and state."""
    return _daily_counts(spark, data_dir, *STATE_KEYS)


def count_by_state_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by day, state and brewery type."""
    return _daily_counts(spark, data_dir, *STATE_KEYS, "brewery_type")


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the city counts for each day."""
    return counts.grand_total(count_by_city(spark, data_dir), [DATE_COLUMN])


def state_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's count and its percentage of the daily total."""
    return counts.with_share(count_by_state(spark, data_dir), [DATE_COLUMN])


def labelled_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state counts with columns renamed for display."""
    labels = {DATE_COLUMN: "day", "n": "breweries"}
    return conform.rename_columns(count_by_state(spark, data_dir), labels)


def cities_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's city counts in descending order."""
    return count_by_city(spark, data_dir).orderBy(
        DATE_COLUMN, *counts.count_order(LOCATION_KEYS)
    )


def state_types_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's counts by state and brewery type, sorted by state."""
    order = counts.key_order(["state", "country", "brewery_type"])
    return count_by_state_type(spark, data_dir).orderBy(DATE_COLUMN, *order)


def cities_above_minimum(
    spark: SparkSession, data_dir: str, min_count: int = 5
) -> DataFrame:
    """Return cities with at least ``min_count`` rows on a day and their percentage of its total."""
    city_counts = counts.with_total(count_by_city(spark, data_dir), [DATE_COLUMN])
    return counts.filter_by_min_count(city_counts, min_count).withColumn(
        "pct", counts.percent("n", "total")
    )
