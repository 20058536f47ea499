"""Lake pipeline jobs that run on a directory of raw tables.

Each job loads a new lake in the shared directory and returns the data read back from it.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from hopstrata.functions.json_text import field_columns, field_names
from hopstrata.operators.calendar import snapshot_dates
from hopstrata.operators.conform import conform_feed
from hopstrata.plans.bronze import land_feed
from hopstrata.plans.lake import create_lake
from hopstrata.plans.publish import PublishedLayers
from hopstrata.plans.raw_files import CsvBronze, JsonLinesBronze
from hopstrata.plans.replay import replay_runs
from hopstrata.plans.reports import BY_CITY, BY_STATE, BY_STATE_TYPE, BY_TYPE, Report
from hopstrata.plans.star import StarSchema
from hopstrata.sources.records import PARSED, parse_records
from hopstrata.sources.tables import CSV_FILES, JSON_FILES, RESPONSES, SNAPSHOTS
from hopstrata.storage.records import ORIGIN
from hopstrata.storage.workspace import new_scratch_path


def _describe_records(records: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Add the extracted ``fields`` and a total field count before the raw record column."""
    return parse_records(records).select(
        *records.drop("record").columns,
        *field_columns(PARSED, fields),
        size(field_names(col(PARSED))).alias("field_count"),
        "record",
    )


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each day's first complete web feed run and return its raw records."""
    lake = create_lake(spark)
    responses = RESPONSES.read(spark, data_dir)
    land_feed(lake, responses, snapshot_dates(responses))
    return _describe_records(lake.bronze.read().drop(ORIGIN), ("id", "phone"))


def split_bronze_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert JSON array files to JSON Lines and return the records and quarantined files."""
    bronze = JsonLinesBronze(create_lake(spark))
    files = JSON_FILES.read(spark, data_dir)
    bronze.land(files, snapshot_dates(files))
    converted = bronze.read().withColumn("outcome", lit("converted"))
    quarantined = (
        bronze.quarantine.read()
        .drop("content")
        .withColumn("outcome", lit("quarantined"))
    )
    return _describe_records(converted, ("id",)).unionByName(
        quarantined, allowMissingColumns=True
    )


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all CSV files and return the well-formed rows, conformed to the feed schema."""
    bronze = CsvBronze(create_lake(spark))
    files = CSV_FILES.read(spark, data_dir)
    bronze.land(files, snapshot_dates(files))
    return bronze.read()


def same_day_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged runs, including same-day reruns, and return each run's status per layer."""
    return replay_runs(create_lake(spark), RESPONSES.read(spark, data_dir))


def publish_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six layer tables and query them by name for daily row and record counts."""
    prefix = f"brewery_{uuid.uuid4().hex[:12]}_"
    layers = PublishedLayers(spark, new_scratch_path(spark, "published"), prefix)
    layers.load(SNAPSHOTS.read(spark, data_dir))
    return layers.reconcile()


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one fact per snapshot row and return the facts joined to their three dimensions."""
    star = StarSchema(spark, new_scratch_path(spark, "star"))
    star.load(SNAPSHOTS.read(spark, data_dir))
    return star.read()
