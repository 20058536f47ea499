"""Predefined scan queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from hopstrata.sources.tables import RESPONSES
from hopstrata.sources.web_feed import WebFeed
from hopstrata.storage.workspace import new_scratch_path


def rest_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from valid logged responses and report rejected pages with a reason."""
    feed = WebFeed(RESPONSES.read(spark, data_dir))
    feed.report_rejected(new_scratch_path(spark, "rejected-pages"))
    return feed.table()
