"""Model the daily snapshots as a star schema for BI tools."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from hopstrata.feed import (
    DATE_COLUMN,
    RETAINED_FIELDS,
    LOCATION_KEYS,
    string_columns_ddl,
)
from hopstrata.operators.calendar import snapshot_dates
from hopstrata.operators.conform import conform_location
from hopstrata.operators.joins import join_on, salted_join
from hopstrata.operators.partitioning import cluster_by
from hopstrata.session import run_concurrently
from hopstrata.storage.appended import AppendedTable
from hopstrata.storage.layout import with_partition_row_number
from hopstrata.storage.snapshots import SnapshotTable
from hopstrata.storage.workspace import materialize_to_parquet

# List the widest dimension first so that the fact rows are narrow after the first join.
DIMENSIONS = {
    "listing": tuple(
        name for name in RETAINED_FIELDS if name not in (*LOCATION_KEYS, "brewery_type")
    ),
    "location": LOCATION_KEYS,
    "type": ("brewery_type",),
}


class Dimension:
    """Dimension table with a stable surrogate ``key`` for each distinct combination of ``fields``.

    Keys are sequential rather than hashed, so they cannot collide.
    """

    def __init__(
        self, spark: SparkSession, root: str, name: str, fields: Sequence[str]
    ):
        self.key, self.fields = f"{name}_key", fields
        schema = f"{self.key} long, {string_columns_ddl(fields)}"
        self.table = AppendedTable(spark, f"{root}/dim_{name}", schema)

    def add_members(self, df: DataFrame) -> None:
        existing_members = self.table.read()
        new_members = join_on(
            df.select(*self.fields).distinct(),
            existing_members,
            self.fields,
            "left_anti",
        )
        max_key = existing_members.agg(coalesce(F.max(self.key), lit(0))).scalar()
        numbered = with_partition_row_number(
            materialize_to_parquet(new_members), (), self.key
        )
        self.table.append(
            numbered.withColumn(self.key, col(self.key) + max_key), cluster=False
        )


class StarSchema:
    """Daily ``facts`` in which the feed fields are replaced by foreign keys to ``dimensions``."""

    def __init__(self, spark: SparkSession, root: str):
        self.dimensions = [
            Dimension(spark, root, *dimension) for dimension in DIMENSIONS.items()
        ]
        self._keys = [dimension.key for dimension in self.dimensions]
        schema = f"record_no long, {DATE_COLUMN} date, " + ", ".join(
            f"{key} long" for key in self._keys
        )
        self.facts = SnapshotTable(spark, f"{root}/facts", schema)

    def load(self, snapshots: DataFrame) -> list[date]:
        """Load pending dates and return them. Dimensions are written before facts."""
        if not (pending_dates := self.facts.pending(snapshot_dates(snapshots))):
            return []
        df = conform_location(snapshots.filter(col(DATE_COLUMN).isin(pending_dates)))
        run_concurrently(
            df.sparkSession, (partial(d.add_members, df) for d in self.dimensions)
        )
        facts = df.select("record_no", DATE_COLUMN, *RETAINED_FIELDS)
        for dimension in self.dimensions:
            keyed_facts = salted_join(facts, dimension.table.read(), dimension.fields)
            facts = materialize_to_parquet(keyed_facts.drop(*dimension.fields))
        return self.facts.write_once(cluster_by(facts, [DATE_COLUMN]), pending_dates)

    def read(self) -> DataFrame:
        """Return the facts joined to their dimension attributes."""
        df = self.facts.read()
        for dimension in reversed(self.dimensions):
            df = salted_join(df, dimension.table.read(), [dimension.key])
        return df.select("record_no", DATE_COLUMN, *self._keys, *RETAINED_FIELDS)
