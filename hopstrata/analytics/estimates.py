"""Approximate aggregations with known error, based on sketches and sampling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from hopstrata.feed import DATE_COLUMN, STATE_KEYS
from hopstrata.operators.conform import conform_location
from hopstrata.operators.counts import count_by, with_share
from hopstrata.operators.listings import COORDINATES, filter_valid_positions
from hopstrata.operators.partitioning import cluster_by
from hopstrata.storage.snapshots import SnapshotTable
from hopstrata.storage.workspace import checkpoint

# 2**14 registers: 8 kB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# With 4,000 counters, counts are overestimated by at most 0.043% of the total. A 0.15% threshold
# thus keeps every value at 0.2% or more and none under 0.1%, leaving fewer than 1,000 values.
FREQUENT_COUNTERS = 4000
FREQUENT_SHARE = 0.0015
MAX_FREQUENT_VALUES = 1000

# Per-partition sketches are first merged in this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


class ListingSketches:
    """Persisted HyperLogLog sketches of listing ids, one per date and country.

    Sketches are mergeable, so cumulative estimates never rescan earlier snapshots.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = f"{DATE_COLUMN} date, country string, row_count long, sketch binary"
        self.table = SnapshotTable(spark, root, schema)

    def load(self, snapshots: DataFrame) -> None:
        """Add or replace the sketches for the dates in ``snapshots``."""
        # Hash first so that empty ids are counted; the sketch skips empty strings.
        sketch = hll_sketch_agg(xxhash64("id"), HLL_PRECISION).alias("sketch")
        df = conform_location(snapshots).filter(col("id").isNotNull())
        sketches = df.groupBy(DATE_COLUMN, "country").agg(
            count("*").alias("row_count"), sketch
        )
        self.table.replace(cluster_by(sketches, [DATE_COLUMN]))

    def estimates(self) -> DataFrame:
        """Return daily and cumulative estimates of the distinct id count per country."""
        cumulative_window = Window.partitionBy("country").orderBy(DATE_COLUMN)
        return self.table.read().select(
            DATE_COLUMN,
            "country",
            "row_count",
            _estimate_distinct_count(col("sketch")).alias("ids_today"),
            _estimate_distinct_count(
                hll_union_agg("sketch").over(cumulative_window)
            ).alias("ids_to_date"),
        )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate cardinality. The self-union forces a register-only, order-independent estimate."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def find_frequent_values(
    df: DataFrame, fields: tuple[str, ...] = ("name", "phone", "website_url", "city")
) -> DataFrame:
    """Find the heavy hitters in each field, such as placeholder values and hot keys.

    Only bounded-size sketches are shuffled, not the long tail of unique values.
    """
    unpivoted = df.unpivot([], list(fields), "field", "value").filter(
        col("value").isNotNull()
    )
    partial_sketches = (
        unpivoted.withColumn("_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("field", "_group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {FREQUENT_COUNTERS})").alias(
                "sketch"
            ),
            count("*").alias("n"),
        )
    )
    combine_sql = f"approx_top_k_combine(sketch, {FREQUENT_COUNTERS})"
    top_k = partial_sketches.groupBy("field").agg(
        expr(f"approx_top_k_estimate({combine_sql}, {MAX_FREQUENT_VALUES})").alias(
            "top"
        ),
        F.sum("n").alias("field_total"),
    )
    counts = top_k.select(
        "field", inline("top").alias("field_value", "estimated_n"), "field_total"
    )
    return counts.filter(col("estimated_n") >= col("field_total") * FREQUENT_SHARE)


def estimate_state_extents(df: DataFrame) -> DataFrame:
    """Estimate p5, p50 and p95 of each state's coordinates, for an outlier-robust bounding box."""
    quantiles = (
        percentile_approx(axis, [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias(axis)
        for axis in COORDINATES
    )
    positions = filter_valid_positions(conform_location(df))
    by_state = positions.groupBy(*STATE_KEYS).agg(count("*").alias("n"), *quantiles)
    by_axis = by_state.unpivot([*STATE_KEYS, "n"], list(COORDINATES), "axis", "q")
    return by_axis.selectExpr(
        *STATE_KEYS, "axis", "n", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95"
    )


def estimate_type_counts(
    df: DataFrame, scale_factor: int = 10, seed: int = 20_241_001
) -> DataFrame:
    """Estimate daily counts by type from a random ``1 / scale_factor`` sample of the rows."""
    sample = df.select(DATE_COLUMN, "brewery_type").sample(
        fraction=1 / scale_factor, seed=seed
    )
    # Checkpoint so that shares and totals are computed from the same sample.
    counts = checkpoint(count_by(sample, [DATE_COLUMN, "brewery_type"]))
    return with_share(counts, [DATE_COLUMN]).select(
        DATE_COLUMN,
        "brewery_type",
        col("n").alias("sample_n"),
        (col("n") * scale_factor).alias("estimated_n"),
        col("pct").alias("estimated_pct"),
    )
