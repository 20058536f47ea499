"""Entry points that run each streaming job over all available data in a raw table."""

from pyspark.sql import DataFrame, SparkSession

from hopstrata.sources.tables import JSON_FILES, LINES, RESPONSES, SNAPSHOTS
from hopstrata.storage.workspace import new_scratch_path
from hopstrata.streaming.lines import (
    LatestRecords,
    LinesToSilver,
    NewListings,
    TypeChanges,
)
from hopstrata.streaming.live_gold import LiveGold
from hopstrata.streaming.summaries import CityReport, ErrorWindows, FileMonitor


def stream_lines_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform each valid record and load it into the silver table exactly once."""
    job = LinesToSilver(spark, new_scratch_path(spark, "lines-to-silver"))
    return job.catch_up(LINES.stream(spark, data_dir))


def stream_latest_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each listing in the record stream."""
    job = LatestRecords(spark, new_scratch_path(spark, "latest-records"))
    return job.catch_up(LINES.stream(spark, data_dir))


def stream_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings from the record stream that do not appear in any snapshot."""
    job = NewListings(
        spark, new_scratch_path(spark, "new-listings"), SNAPSHOTS.read(spark, data_dir)
    )
    return job.catch_up(LINES.stream(spark, data_dir))


def stream_type_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect openings, closures and other brewery type changes in the record stream."""
    job = TypeChanges(spark, new_scratch_path(spark, "type-changes"))
    return job.catch_up(LINES.stream(spark, data_dir))


def stream_live_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four standard reports from the latest snapshot and apply streamed updates."""
    job = LiveGold(
        spark, new_scratch_path(spark, "live-gold"), SNAPSHOTS.read(spark, data_dir)
    )
    return job.catch_up(LINES.stream(spark, data_dir))


def stream_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the city report as snapshot rows arrive."""
    job = CityReport(spark, new_scratch_path(spark, "city-report"))
    return job.catch_up(SNAPSHOTS.stream(spark, data_dir))


def stream_fetch_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count web feed failures in ten-minute sliding windows and flag outages."""
    job = ErrorWindows(spark, new_scratch_path(spark, "error-windows"))
    return job.catch_up(RESPONSES.stream(spark, data_dir))


def stream_file_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily raw file volume and counts of malformed, empty and duplicate files."""
    job = FileMonitor(spark, new_scratch_path(spark, "file-monitor"))
    return job.catch_up(JSON_FILES.stream(spark, data_dir))
