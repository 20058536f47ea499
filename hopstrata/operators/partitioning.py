"""Partitioning and skew detection helpers.

Two session settings control these helpers; neither affects query results:

``spark.hopstrata.smallInputBytes``
    Inputs that the optimizer estimates at or below this size cannot overload a task, so they skip
    hot-key detection. Inputs up to four times this size are repartitioned across all cores.
``spark.hopstrata.rowsPerTask``
    A key with more rows than this is considered hot and is split across several tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, spark_partition_id, xxhash64

SMALL_INPUT_BYTES = "spark.hopstrata.smallInputBytes"
ROWS_PER_TASK = "spark.hopstrata.rowsPerTask"
_DEFAULTS = {SMALL_INPUT_BYTES: 16 * 2**20, ROWS_PER_TASK: 100_000}
_SPREAD_FACTOR = 4

# A sketch of m keys finds every key with over 7/m of the rows, so tracking this many keys per task
# detects every key with more rows than the per-task average.
_SKETCHED_KEYS_PER_TASK = 8
_SKETCHED_KEYS = range(10_000, 1_000_001)
_SKETCH_MERGERS = 64


def get_int_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate of the total input size of ``df``, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def is_small(df: DataFrame, factor: int = 1) -> bool:
    """Check if the input size is at most ``factor`` times the small-input limit. Runs no job."""
    return estimate_input_bytes(df) <= factor * get_int_setting(
        df.sparkSession, SMALL_INPUT_BYTES
    )


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a fairly small input across all cores, by ``keys`` if given, before costly work.

    Such an input may be a single Parquet row group. A large input already has enough splits and
    is not shuffled.
    """
    if not is_small(df, _SPREAD_FACTOR):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def cluster_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cluster rows by ``keys`` before a partitioned write to produce fewer, larger files.

    Rebalancing splits a hot key across tasks, but would coalesce a small input into one task.
    Small writes are dominated by the cost of opening files, so they are hash-partitioned instead.
    """
    return (
        repartition_for_parallelism(df, *keys)
        if keys and is_small(df)
        else df.hint("rebalance", *keys)
    )


def sort_for_write(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Sort before a write partitioned by ``key``, so that each partition reads back in ``order``.

    A large input is range-partitioned into several files whose names follow the sort order. A
    small input produces one file per partition directory and skips the sampling pass.
    """
    if is_small(df):
        return repartition_for_parallelism(df, key).sortWithinPartitions(key, *order)
    return df.orderBy(key, *order)


def key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int | None = None
) -> dict[int, int]:
    """Map the ``key_hash`` of each hot key to the number of tasks that it needs.

    Each task builds a frequent-items sketch of all its rows, and only the sketches are shuffled.
    """
    if is_small(df):
        return {}
    threshold = rows_per_task or get_int_setting(df.sparkSession, ROWS_PER_TASK)
    target_size = _SKETCHED_KEYS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    sketch_size = min(max(target_size, _SKETCHED_KEYS[0]), _SKETCHED_KEYS[-1])
    merge_group = spark_partition_id() % _SKETCH_MERGERS
    heavy_hitters = (
        df.select(key_hash(keys).alias("hash"), merge_group.alias("merger"))
        .groupBy("merger")
        .agg(expr(f"approx_top_k_accumulate(hash, {sketch_size}) AS sketch"))
        # Group by a constant so that empty tasks emit nothing; empty sketches cannot be combined.
        .groupBy(lit("all"))
        .agg(expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"))
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {sketch_size}))")
        .filter(col("count") > threshold)
    )
    return {key: -(-count // threshold) for key, count in heavy_hitters.collect()}
