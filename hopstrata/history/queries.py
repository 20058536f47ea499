"""Entry points that run the history jobs on a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from hopstrata.history import changes, landed, merged
from hopstrata.sources.tables import LINES, SNAPSHOTS
from hopstrata.storage.workspace import new_scratch_path


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings added, removed or changed in each snapshot."""
    return changes.build_change_feed(SNAPSHOTS.read(spark, data_dir))


def state_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each state's growth between snapshots into additions, removals and moves."""
    return changes.compute_state_turnover(SNAPSHOTS.read(spark, data_dir))


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listing transitions from one brewery type to another."""
    return changes.count_type_transitions(SNAPSHOTS.read(spark, data_dir))


def listing_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each daily cohort of new listings."""
    return changes.compute_cohort_retention(SNAPSHOTS.read(spark, data_dir))


def merge_current_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every snapshot and return the latest values of all listings ever seen."""
    directory = merged.CurrentDirectory(spark, new_scratch_path(spark, "directory"))
    directory.merge(SNAPSHOTS.read(spark, data_dir))
    return directory.read()


def brewery_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of every listing with its validity interval (SCD Type 2)."""
    history = merged.VersionHistory(spark, new_scratch_path(spark, "versions"))
    history.merge(SNAPSHOTS.read(spark, data_dir))
    return history.read()


def restore_daily_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild daily listings from the version history, to show it can replace the snapshots."""
    history = merged.VersionHistory(spark, new_scratch_path(spark, "versions"))
    history.merge(SNAPSHOTS.read(spark, data_dir))
    return history.restore()


def incremental_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of inserts, updates and deletes for the stored city counts."""
    counts = merged.CityCounts(spark, new_scratch_path(spark, "city-counts"))
    counts.merge(SNAPSHOTS.read(spark, data_dir))
    return counts.changes.read()


def upsert_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed records into the latest snapshot and return the result."""
    directory = landed.UpsertedDirectory(spark, new_scratch_path(spark, "directory"))
    directory.reset(SNAPSHOTS.read(spark, data_dir))
    directory.upsert(LINES.read(spark, data_dir))
    return directory.read()


def lines_as_of_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each landed record with the matching snapshot row as of its fetch time."""
    lines = LINES.read(spark, data_dir)
    snapshots = SNAPSHOTS.read(spark, data_dir)
    return landed.compare_with_snapshots(lines, snapshots)
