"""Reconcile individually landed records with the daily snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from hopstrata.feed import DATE_COLUMN, RETAINED_FIELDS, string_columns_ddl
from hopstrata.operators.calendar import snapshot_dates
from hopstrata.operators.joins import salted_join
from hopstrata.operators.listings import VALUE_FIELDS, changed_fields, top_row_per_group
from hopstrata.operators.ordering import as_of_join
from hopstrata.sources.records import parse_valid_lines
from hopstrata.storage.keyed import KeyedTable
from hopstrata.storage.workspace import cached, checkpoint


class UpsertedDirectory:
    """The latest snapshot, kept up to date by upserting individual records.

    The latest ``fetched_at`` wins, regardless of arrival order. Ties prefer a line to the snapshot,
    then the higher ``line_id``. ``outcome`` marks each row as kept, updated or inserted relative to
    the snapshot.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = f"{string_columns_ddl(RETAINED_FIELDS)}, fetched_at timestamp, outcome string, line_id long"
        self.table = KeyedTable(spark, root, schema, ["id"])

    def read(self) -> DataFrame:
        return self.table.read().drop("line_id")

    def reset(self, snapshots: DataFrame) -> None:
        """Overwrite the table with the latest snapshot."""
        is_latest_date = col(DATE_COLUMN).isin(snapshot_dates(snapshots)[-1:])
        latest_snapshot = snapshots.filter(is_latest_date & col("id").isNotNull())
        deduplicated = top_row_per_group(
            latest_snapshot.select(*RETAINED_FIELDS, "fetched_at", "record_no"),
            ["id"],
            ["record_no"],
        )
        lineage_columns = {"outcome": lit("kept"), "line_id": lit(None).cast("long")}
        self.table.replace(deduplicated.withColumns(lineage_columns))

    def upsert(self, lines: DataFrame) -> None:
        """Upsert raw lines. Idempotent, since only new or superseding records are written."""
        in_snapshot = col("outcome").isin("kept", "updated")
        outcome = when(in_snapshot, "updated").otherwise("inserted")
        with cached(
            parse_valid_lines(lines.drop("landed_at"), VALUE_FIELDS)
        ) as candidates:
            upserts = self.table.winners(
                candidates, ["fetched_at", "line_id"], carry=["outcome"]
            )
            self.table.merge(upserts.withColumn("outcome", outcome))


def compare_with_snapshots(lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Match each line to its id's latest snapshot row as of fetch time, and list changed fields.

    The as-of join uses only ids and timestamps; the values are joined in afterwards.
    """
    values = struct(*VALUE_FIELDS)
    parsed = parse_valid_lines(
        lines.select("line_id", "fetched_at", "record"), VALUE_FIELDS
    )
    line_values = parsed.select("line_id", "id", "fetched_at", values.alias("new"))
    landed = checkpoint(line_values.distinct())
    snapshot_rows = snapshots.filter(col("id").isNotNull())
    matches = checkpoint(
        as_of_join(landed, snapshot_rows, "id", "fetched_at", "line_id", "record_no")
    )
    snapshot_values = (
        snapshot_rows.select("record_no", "fetched_at", values.alias("old"))
        .withColumnRenamed("fetched_at", "snapshot_fetched_at")
        .dropDuplicates(["record_no"])
        .join(matches.select("record_no").distinct(), "record_no", "left_semi")
    )
    matched_values = salted_join(matches, snapshot_values, ["record_no"])
    diff_fields = when(col("old").isNotNull(), changed_fields("old", "new"))
    return landed.join(matched_values, "line_id", "left").select(
        "line_id",
        "id",
        "record_no",
        "snapshot_fetched_at",
        diff_fields.alias("changed_fields"),
    )
