"""Data quality jobs that run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from hopstrata.feed import DATE_COLUMN, RETAINED_FIELDS
from hopstrata.plans.lake import create_lake
from hopstrata.quality import cleaning, monitors, positions, profile, schema, validation
from hopstrata.sources.tables import JSON_FILES, RESPONSES, SNAPSHOTS
from hopstrata.sources.web_feed import WebFeed


def _read_kept_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return SNAPSHOTS.read(spark, data_dir).select(
        "record_no", DATE_COLUMN, *RETAINED_FIELDS
    )


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each day's raw files contain every feed field."""
    return schema.required_field_coverage(JSON_FILES.read(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report day-to-day schema drift in the web feed's fields and JSON types."""
    return schema.schema_drift(WebFeed(RESPONSES.read(spark, data_dir)).records())


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily null, blank, distinct and leading-zero counts for each feed field."""
    return profile.profile_fields(SNAPSHOTS.read(spark, data_dir))


def redundant_field_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the redundancy between each pair of feed fields."""
    return profile.compare_field_pairs(SNAPSHOTS.read(spark, data_dir))


def partition_layout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile candidate partition layouts for each snapshot: by country, state or city."""
    return profile.profile_partitions(SNAPSHOTS.read(spark, data_dir))


def typed_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained fields with the coordinates cast to numbers."""
    return cleaning.cast_coordinates(_read_kept_fields(spark, data_dir))


def clean_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the retained fields so that formatting differences do not split report groups."""
    return cleaning.clean_fields(_read_kept_fields(spark, data_dir))


def dedupe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the snapshots to one record per listing and date."""
    return cleaning.deduplicate(SNAPSHOTS.read(spark, data_dir))


def city_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city spelling to its canonical name."""
    return cleaning.city_spellings(SNAPSHOTS.read(spark, data_dir))


def canonical_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily city report grouped by canonical city name."""
    return cleaning.canonical_city_counts(SNAPSHOTS.read(spark, data_dir))


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the snapshots and return the rule violations of each quarantined record."""
    records = validation.ValidatedRecords(create_lake(spark))
    records.load(SNAPSHOTS.read(spark, data_dir))
    return records.violations()


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings more than 100 km from their city centre."""
    return positions.find_position_outliers(SNAPSHOTS.read(spark, data_dir))


def coordinate_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected coordinates for listings with decimal commas, swapped axes or sign errors."""
    return positions.find_position_repairs(SNAPSHOTS.read(spark, data_dir))


def snapshot_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily snapshot volumes, flagging missing and low-volume days."""
    return monitors.daily_volumes(SNAPSHOTS.read(spark, data_dir))


def fetch_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise failed pages, retries and latency for each web feed run."""
    return monitors.run_health(RESPONSES.read(spark, data_dir))
