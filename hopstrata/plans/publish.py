"""Publish the layers as catalog tables that analysts can query with SQL."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from hopstrata.feed import DATE_COLUMN, RETAINED_FIELDS
from hopstrata.operators.conform import conform_feed
from hopstrata.operators.partitioning import repartition_for_parallelism
from hopstrata.plans.gold import write_reports
from hopstrata.plans.lake import Lake
from hopstrata.plans.reports import STANDARD_REPORTS
from hopstrata.session import run_concurrently
from hopstrata.sources.tables import SNAPSHOTS
from hopstrata.storage.catalog import register_table

# Drop display labels: plain column names need no SQL quoting, and every metastore accepts them.
_REPORTS = tuple(replace(report, labels={}) for report in STANDARD_REPORTS)


class PublishedLayers:
    """Date-partitioned catalog tables: ``<prefix>bronze``, ``<prefix>silver`` and one per report.

    The prefix may include a database name, as in ``analytics.brewery_``.
    """

    def __init__(self, spark: SparkSession, root_dir: str, prefix: str):
        self.spark = spark
        self.prefix = prefix
        self._lake = Lake(spark, root_dir, silver_partitions=())
        self._tables = {
            "bronze": self._lake.table("bronze_rows", SNAPSHOTS.schema),
            "silver": self._lake.silver,
            **{report.name: self._lake.gold(report) for report in _REPORTS},
        }

    def load(self, snapshots: DataFrame) -> None:
        """Add or overwrite the date partitions in ``snapshots``, leaving all others unchanged."""
        silver = conform_feed(snapshots).select(*RETAINED_FIELDS, DATE_COLUMN)
        writes = (
            partial(
                self._tables["bronze"].replace,
                repartition_for_parallelism(snapshots, DATE_COLUMN),
            ),
            partial(
                self._tables["silver"].replace,
                repartition_for_parallelism(silver, DATE_COLUMN),
            ),
            partial(write_reports, self._lake, silver, _REPORTS),
        )
        run_concurrently(self.spark, writes)
        for name, table in self._tables.items():
            register_table(table, self.prefix + name)

    def reconcile(self) -> DataFrame:
        """Count rows and source records per table and date. Each date's records should match."""

        def count_by_date(name: str) -> DataFrame:
            record_count = count("*") if name in ("bronze", "silver") else F.sum("n")
            return (
                self.spark.table(self.prefix + name)
                .groupBy(lit(name).alias("layer_table"), DATE_COLUMN)
                .agg(count("*").alias("row_count"), record_count.alias("records"))
            )

        return reduce(lambda a, b: a.unionByName(b), map(count_by_date, self._tables))
