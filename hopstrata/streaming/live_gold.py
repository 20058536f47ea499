"""Incrementally update the four standard reports between daily snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from hopstrata.feed import DATE_COLUMN, LOCATION_KEYS, string_columns_ddl
from hopstrata.operators.calendar import snapshot_dates
from hopstrata.operators.conform import conform_location
from hopstrata.operators.counts import percent, sum_counts
from hopstrata.operators.listings import latest_listings
from hopstrata.plans.reports import BY_TYPE, STANDARD_REPORTS
from hopstrata.sources.records import parse_valid_lines
from hopstrata.storage.keyed import KeyedTable
from hopstrata.storage.workspace import cached
from hopstrata.streaming.job import StreamJob

_GROUP_KEYS = (*LOCATION_KEYS, "brewery_type")
_KEY = ("report", *_GROUP_KEYS)


class LiveGold(StreamJob):
    """Initialize the reports from the latest snapshot, then apply count deltas from newer lines.

    Each batch updates ``reports`` before ``listings``. The reports record the listings version
    they were computed from, so a replayed batch is not double-counted.
    """

    def __init__(self, spark: SparkSession, base_path: str, snapshots_df: DataFrame):
        super().__init__(base_path)
        listing_schema = f"id string, {string_columns_ddl(_GROUP_KEYS)}, fetched_at timestamp, line_id long"
        self.listings = KeyedTable(
            spark, f"{base_path}/listings", listing_schema, ["id"]
        )
        report_schema = (
            f"{string_columns_ddl(_KEY)}, n long, pct double, updated_from string"
        )
        self.reports = KeyedTable(
            spark, f"{base_path}/reports", report_schema, _KEY, buckets=1
        )
        if self.listings.version() is None:
            latest_df = snapshots_df.filter(
                col(DATE_COLUMN).isin(snapshot_dates(snapshots_df)[-1:])
            )
            with cached(
                conform_location(
                    latest_listings(latest_df, [*_GROUP_KEYS, "fetched_at"])
                )
            ) as base_df:
                self._publish(_expand_grouping_sets(base_df.withColumn("n", lit(1))))
                self.listings.replace(
                    base_df.withColumn("line_id", lit(None).cast("long"))
                )

    def absorb(self, batch_df: DataFrame) -> None:
        order_cols = ["fetched_at", "line_id"]
        old_group = struct(*_GROUP_KEYS).alias("old_group")
        with (
            cached(
                conform_location(
                    parse_valid_lines(batch_df.drop("landed_at"), _GROUP_KEYS)
                )
            ) as lines_df,
            cached(
                self.listings.winners(lines_df, order_cols, carry=[old_group])
            ) as upserts_df,
        ):
            reports_df = self.reports.read()
            if reports_df.filter(
                col("updated_from") == self.listings.version()
            ).isEmpty():
                retractions_df = upserts_df.dropna(subset="old_group").select(
                    "old_group.*", lit(-1)
                )
                deltas_df = upserts_df.select(*_GROUP_KEYS, lit(1).alias("n")).union(
                    retractions_df
                )
                self._publish(
                    _expand_grouping_sets(deltas_df).union(
                        reports_df.select(*_KEY, "n")
                    )
                )
            self.listings.merge(upserts_df)

    def read(self) -> DataFrame:
        return self.reports.read().drop("updated_from")

    def _publish(self, partial_counts_df: DataFrame) -> None:
        report_col = col("report")
        with cached(sum_counts(partial_counts_df, _KEY).filter("n > 0")) as counts_df:
            total = (
                counts_df.filter(report_col == BY_TYPE.name).agg(F.sum("n")).scalar()
            )
            has_share = report_col.isin(
                [report.name for report in STANDARD_REPORTS if report.share]
            )
            derived_cols = {
                "pct": when(has_share, percent("n", total)),
                "updated_from": lit(self.listings.version()).cast("string"),
            }
            self.reports.replace(counts_df.withColumns(derived_cols))


def _expand_grouping_sets(counts_df: DataFrame) -> DataFrame:
    """Sum ``n`` at the finest grain and emit each group once per report, with unused keys null."""
    null_key = lit(None).cast("string")
    grouping_sets = (
        struct(
            lit(report.name).alias("report"),
            *(
                (col(key) if key in report.keys else null_key).alias(key)
                for key in _GROUP_KEYS
            ),
        )
        for report in STANDARD_REPORTS
    )
    return sum_counts(counts_df, _GROUP_KEYS).select(inline(array(*grouping_sets)), "n")
