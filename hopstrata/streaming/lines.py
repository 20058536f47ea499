"""Streaming jobs for individual records, which can arrive late, duplicated or out of order.

Their state grows with the number of listings, so it is kept in Parquet tables rather than
in the state store.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, lit, struct, when

from hopstrata.feed import (
    DATE_COLUMN,
    FEED_FIELDS,
    RETAINED_FIELDS,
    LOCATION_KEYS,
    string_columns_ddl,
)
from hopstrata.functions.json_text import field_columns, field_names
from hopstrata.operators.calendar import snapshot_dates
from hopstrata.operators.conform import conform_location, with_ingestion_date, utc_date
from hopstrata.operators.joins import find_new_rows
from hopstrata.operators.listings import VALUE_FIELDS, top_row_per_group
from hopstrata.operators.ordering import with_preceding
from hopstrata.session import run_concurrently
from hopstrata.sources.records import PARSED, parse_records, parse_valid_lines
from hopstrata.sources.tables import LINES
from hopstrata.storage.appended import AppendedTable
from hopstrata.storage.keyed import DELETED, KeyedTable
from hopstrata.storage.workspace import cached, new_scratch_path, scoped_scratch_folder
from hopstrata.streaming.job import StreamJob


class LinesToSilver(StreamJob):
    """Append each line exactly once: valid records to ``silver``, the rest to ``quarantine``."""

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(base_path)
        schema = f"line_id long, {DATE_COLUMN} date, fetched_at timestamp, {string_columns_ddl(RETAINED_FIELDS)}"
        self.silver = AppendedTable(spark, f"{base_path}/silver", schema, [DATE_COLUMN])
        self.quarantine = AppendedTable(
            spark,
            f"{base_path}/quarantine",
            f"{LINES.schema}, {DATE_COLUMN} date",
            [DATE_COLUMN],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_ingestion_date(stream_df, utc_date(col("landed_at")))

    def absorb(self, batch_df: DataFrame) -> None:
        # A duplicate has the same landing time as the original, so only check these partitions.
        partition_filter = {DATE_COLUMN: snapshot_dates(batch_df)}
        silver_ids_df, quarantined_ids_df = (
            table.read(partition_filter).select("line_id")
            for table in (self.silver, self.quarantine)
        )
        new_lines_df = find_new_rows(
            batch_df.distinct(), silver_ids_df.union(quarantined_ids_df), ["line_id"]
        )
        is_record = arrays_overlap(field_names(col(PARSED)), lit(list(FEED_FIELDS)))
        parsed_df = parse_records(new_lines_df).select(
            "*",
            *field_columns(PARSED, RETAINED_FIELDS),
            is_record.eqNullSafe(True).alias("accepted"),
        )
        with cached(parsed_df.drop(PARSED)) as lines_df:
            append_tasks = (
                partial(
                    self.silver.append, conform_location(lines_df.filter("accepted"))
                ),
                partial(self.quarantine.append, lines_df.filter("NOT accepted")),
            )
            run_concurrently(batch_df.sparkSession, append_tasks)

    def read(self) -> DataFrame:
        return self.silver.read()


class LatestRecords(StreamJob):
    """Upsert the latest record per listing. Late-arriving older records never overwrite it."""

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(base_path)
        schema = (
            f"{string_columns_ddl(RETAINED_FIELDS)}, line_id long, fetched_at timestamp"
        )
        self.table = KeyedTable(spark, f"{base_path}/latest", schema, ["id"])

    def absorb(self, batch_df: DataFrame) -> None:
        with cached(
            parse_valid_lines(batch_df.drop("landed_at"), VALUE_FIELDS)
        ) as lines_df:
            self.table.merge(self.table.winners(lines_df, ["fetched_at", "line_id"]))

    def read(self) -> DataFrame:
        return self.table.read()


class NewListings(StreamJob):
    """Keep the earliest line by landing time for each id that is not in ``snapshots_df``."""

    _FIELDS = ("name", "brewery_type", *LOCATION_KEYS)

    def __init__(self, spark: SparkSession, base_path: str, snapshots_df: DataFrame):
        super().__init__(base_path)
        schema = f"id string, line_id long, landed_at timestamp, {string_columns_ddl(self._FIELDS)}"
        self.table = KeyedTable(spark, f"{base_path}/new_listings", schema, ["id"])
        # Materialize the distinct ids once to avoid scanning the full history in every batch.
        self._known_ids = KeyedTable(
            spark, new_scratch_path(spark, "known-ids"), "id string", ["id"]
        )
        self._known_ids.replace(snapshots_df.select("id").distinct())

    def absorb(self, batch_df: DataFrame) -> None:
        lines_df = parse_valid_lines(batch_df, self._FIELDS)
        order_cols = ["landed_at", "line_id"]
        with (
            cached(
                top_row_per_group(lines_df, ["id"], order_cols, lowest=True)
            ) as earliest_df,
            cached(
                earliest_df.join(self._known_ids.lookup(earliest_df), "id", "left_anti")
            ) as new_listings_df,
        ):
            self.table.merge(
                self.table.winners(new_listings_df, order_cols, lowest=True)
            )

    def read(self) -> DataFrame:
        return self.table.read()


class TypeChanges(StreamJob):
    """Track lines whose brewery type differs from the previously fetched line for the same id.

    A late-arriving line can fall between two stored lines, so ``events`` keeps every line's type.
    Only the late line and its successor can be affected, so only those two rows are rewritten.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(base_path)
        line_schema = "line_id long, id string, fetched_at timestamp"
        table_options = {"key": ["id", "line_id"], "bucket_by": ["id"]}
        self.events = KeyedTable(
            spark,
            f"{base_path}/events",
            f"{line_schema}, new_type string",
            **table_options,
        )
        change_schema = f"{line_schema}, old_type string, new_type string"
        self.changes = KeyedTable(
            spark, f"{base_path}/changes", change_schema, **table_options
        )

    def absorb(self, batch_df: DataFrame) -> None:
        parsed_df = parse_valid_lines(batch_df.drop("landed_at"), ("brewery_type",))
        with (
            scoped_scratch_folder(batch_df.sparkSession),
            cached(
                parsed_df.withColumnRenamed("brewery_type", "new_type").distinct()
            ) as lines_df,
            cached(self.events.lookup(lines_df)) as existing_events_df,
        ):
            new_events_df = lines_df.join(existing_events_df, "line_id", "left_anti")
            events_df = new_events_df.withColumn("is_fresh", lit(True)).unionByName(
                existing_events_df.withColumn("is_fresh", lit(False))
            )
            # Write events last: until they are stored, a retried batch produces the same changes.
            self.changes.merge(self._corrections(events_df))
            self.events.merge(new_events_df)

    @staticmethod
    def _corrections(events_df: DataFrame) -> DataFrame:
        event = struct("new_type", "is_fresh")
        lagged_df = with_preceding(
            events_df, ["id"], ["fetched_at", "line_id"], event, "before"
        )
        old_type = col("before.new_type")
        is_new_event = col("is_fresh")
        type_changed = col("before").isNotNull() & ~old_type.eqNullSafe(col("new_type"))
        is_affected = when(is_new_event, type_changed).otherwise(col("before.is_fresh"))
        return lagged_df.filter(is_affected).withColumns(
            {"old_type": old_type, DELETED: ~type_changed}
        )

    def read(self) -> DataFrame:
        return self.changes.read()
