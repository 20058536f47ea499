"""DataFrame and column helpers shared by the corpus operators."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    from_json,
    inline,
    least,
    lit,
    make_valid_utf8,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from hopstrata.operators.partitioning import (
    repartition_for_parallelism,
    get_shuffle_partitions,
)
from hopstrata.storage.workspace import materialize_to_parquet

# Equivalent to a hash table of about 50 MB for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 250_000
_COPIES_PER_ARRAY = 10_000

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 3_000_000


def prepare_for_python_udf(df: DataFrame) -> DataFrame:
    """Repartition text data to use all cores and cap the Arrow batch size for Python UDFs.

    Each batch is buffered several times off-heap, and with Spark's default a batch of long texts
    can reach tens of megabytes. The session's limit is lowered unless it was set explicitly.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return repartition_for_parallelism(df)


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with the replacement character."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON, avoiding a separate JVM call for each element."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan as a literal."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    values = nested_literal(records, f"array<{struct.simpleString()}>")
    return spark.range(0, 1, numPartitions=1).select(inline(values))


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if ``count`` is small enough. Assumes narrow rows."""
    return broadcast(rows) if count <= MAX_BROADCAST_ROWS else rows


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed value between 0 and 1."""
    return xxhash64(*columns) / 2.0**64 + 0.5


def sampling_threshold(sample_size: int, total_rows: int) -> float:
    """Return a ``uniform`` cutoff that keeps at least ``sample_size`` rows with high probability."""
    return (1.2 * sample_size + 50) / max(total_rows, 1)


def hash_sample(
    rows: DataFrame, hash_columns: Sequence[str], max_rows: int
) -> DataFrame:
    """Materialize up to ``max_rows`` rows with the lowest hash of ``hash_columns``.

    Rows are filtered before sorting, so few extra rows are shuffled.
    """
    candidates_df = rows.filter(
        uniform(*hash_columns) <= sampling_threshold(max_rows, rows.count())
    )
    return materialize_to_parquet(
        candidates_df.orderBy(uniform(*hash_columns)).limit(max_rows)
    )


def with_random_rank(
    rows: DataFrame, keys: Sequence[str], random_value: Column
) -> DataFrame:
    """Add a zero-based ``rank`` within each group, ordered by a ``uniform`` random value.

    To avoid skew, each group is split by that value into one range bucket per shuffle partition.
    Ranks in a bucket are offset by the row count of the preceding buckets. ``rows`` is read twice.
    """
    bucket = floor(col("_draw") * get_shuffle_partitions(rows.sparkSession)).alias(
        "range"
    )
    bucket_key = F.struct(F.struct(*keys).alias("group"), bucket)
    bucketed_df = rows.withColumn("_draw", random_value).withColumn("_cell", bucket_key)
    running_total = F.sum("count").over(
        Window.partitionBy("_cell.group").orderBy("_cell.range")
    )
    offsets_df = (
        bucketed_df.groupBy("_cell")
        .count()
        .select("_cell", (running_total - col("count")).alias("rank"))
    )
    rank_in_bucket = row_number().over(Window.partitionBy("_cell").orderBy("_draw")) - 1
    ranked_df = bucketed_df.join(offsets_df, "_cell").withColumn(
        "rank", col("rank") + rank_in_bucket
    )
    return ranked_df.drop("_cell", "_draw")


def resample_rows(rows: DataFrame, key: Column, target_counts: DataFrame) -> DataFrame:
    """Replicate or drop rows so that each ``key`` reaches its target row count.

    ``target_counts`` has one row per ``key``, with the current count in ``rows`` and the target in
    ``copies``. Rows with the same key are interchangeable. The input is not shuffled if only a
    small number of keys change count.
    """
    copy_exprs = ("key", "copies div rows AS each", "copies % rows AS rest")
    changes_df = materialize_to_parquet(
        target_counts.filter("copies != rows").selectExpr(*copy_exprs)
    )
    num_changes, num_remainders = changes_df.agg(
        F.count("*"), count_if(col("rest") > 0)
    ).first()
    keyed_df = rows.select(key.alias("key"), F.struct("*").alias("row"))
    copies_df = keyed_df.join(
        broadcast_if_small(changes_df, num_changes), "key", "left"
    ).select("row", coalesce("each", lit(1)).alias("copies"))
    if num_remainders:
        remainders_df = keyed_df.join(
            broadcast_if_small(changes_df.filter("rest > 0"), num_remainders), "key"
        )
        copies_df = copies_df.union(
            remainders_df.dropDuplicates(["key"]).select("row", "rest")
        )
    copies = col("copies")
    chunk_start = col("first")
    chunk_size = lit(_COPIES_PER_ARRAY)
    return (
        copies_df.filter(copies > 0)
        .withColumn("first", explode(sequence(lit(1), copies, chunk_size)))
        .withColumn(
            "copy",
            explode(sequence(chunk_start, least(chunk_start + chunk_size - 1, copies))),
        )
        .select("row.*")
    )
