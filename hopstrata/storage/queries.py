"""Queries that round-trip data through each table type, given a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from hopstrata.feed import (
    DATE_COLUMN,
    RETAINED_FIELDS,
    LOCATION_KEYS,
    string_columns_ddl,
)
from hopstrata.operators.calendar import snapshot_dates
from hopstrata.operators.joins import join_on
from hopstrata.operators.partitioning import repartition_for_parallelism
from hopstrata.sources.records import to_json_records
from hopstrata.sources.tables import SNAPSHOTS
from hopstrata.storage.appended import AppendedTable
from hopstrata.storage.snapshots import SnapshotTable
from hopstrata.storage.workspace import new_scratch_path

HISTORY_SCHEMA = (
    f"record_no long, {DATE_COLUMN} date, {string_columns_ddl(RETAINED_FIELDS)}"
)
SERVED_COUNTRIES = ("Kestrany", "São Brelo", "Tavuri Isles")


def _history_by_location(spark: SparkSession, data_dir: str) -> AppendedTable:
    table = AppendedTable(
        spark, new_scratch_path(spark, "history"), HISTORY_SCHEMA, LOCATION_KEYS
    )
    table.append(SNAPSHOTS.read(spark, data_dir))
    return table


def write_partitioned_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all snapshots partitioned by country, state and city, then read them back."""
    return _history_by_location(spark, data_dir).read()


def read_silver_location(
    spark: SparkSession, data_dir: str, countries: tuple[str, ...] = SERVED_COUNTRIES
) -> DataFrame:
    """Return the history of ``countries``, using partition pruning to skip all others."""
    return _history_by_location(spark, data_dir).read(only={"country": countries})


def compact_history(table: AppendedTable) -> DataFrame:
    """Compact a table with ``HISTORY_SCHEMA`` and return the resulting per-partition statistics."""
    keys = table.partition_by
    before_df = table.compact()
    after_df = (
        table.read()
        .withColumn("file", col("_metadata.file_name"))
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            count_distinct(DATE_COLUMN).alias("dates"),
            count_distinct("id").alias("ids"),
            count_distinct("file").alias("files_after"),
        )
    )
    metric_columns = ("row_count", "dates", "ids", "files_before", "files_after")
    return join_on(after_df, before_df, keys).select(*keys, *metric_columns)


def write_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each snapshot once to its date partition, then read them all back."""
    snapshots_df = SNAPSHOTS.read(spark, data_dir)
    table = SnapshotTable(spark, new_scratch_path(spark, "snapshots"), SNAPSHOTS.schema)
    table.write_once(
        repartition_for_parallelism(snapshots_df, DATE_COLUMN),
        snapshot_dates(snapshots_df),
    )
    return table.read()


def export_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all snapshots as date-partitioned JSON Lines, then read them back."""
    schema = f"{DATE_COLUMN} date, record string"
    table = SnapshotTable(
        spark, new_scratch_path(spark, "export"), schema, file_format="text"
    )
    table.replace(
        to_json_records(
            repartition_for_parallelism(SNAPSHOTS.read(spark, data_dir), DATE_COLUMN)
        )
    )
    return table.read()
