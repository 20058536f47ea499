"""Profile the feed's columns to inform schema and partitioning decisions."""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, isnull, length, lit, trim, when

from hopstrata.feed import DATE_COLUMN, FEED_FIELDS, LOCATION_KEYS
from hopstrata.operators.conform import conform_location
from hopstrata.operators.counts import count_by, percent, rollup_counts, sum_where
from hopstrata.operators.partitioning import repartition_for_parallelism
from hopstrata.session import create_local_dataframe

SMALL_PARTITION_ROWS = 100


def profile_fields(
    snapshots: DataFrame, fields: tuple[str, ...] = FEED_FIELDS
) -> DataFrame:
    """Return null, blank, distinct and leading-zero counts and maximum length per date and field.

    Leading zeros indicate values that a numeric cast would corrupt.

    Fields are aggregated separately, so a task holds the distinct values of only one column.
    This requires one scan per field, reading only that column and the date, so ``snapshots``
    should be a stored columnar table rather than an expensive query.
    """
    value_counts = reduce(
        DataFrame.union, (_profile_values(snapshots, name) for name in fields)
    )
    return value_counts.groupBy(DATE_COLUMN, "field").agg(
        F.sum("n").alias("row_count"),
        sum_where(isnull("length")).alias("null_count"),
        sum_where(col("is_blank")).alias("blank_count"),
        count("length").alias("distinct_count"),
        sum_where(col("has_leading_zero")).alias("leading_zero_count"),
        F.max("length").alias("max_length"),
    )


def _profile_values(snapshots: DataFrame, field: str) -> DataFrame:
    """Count and profile each distinct value of ``field`` per date. Nulls have a null ``length``."""
    value = col("value")
    keys = [DATE_COLUMN, "value"]
    field_values = snapshots.select(DATE_COLUMN, col(field).alias("value"))
    return count_by(repartition_for_parallelism(field_values, *keys), keys).select(
        DATE_COLUMN,
        lit(field).alias("field"),
        "n",
        length(value).alias("length"),
        (trim(value) == "").alias("is_blank"),
        value.rlike(r"\A0[0-9]++\z").alias("has_leading_zero"),
    )


def compare_field_pairs(
    df: DataFrame, fields: tuple[str, ...] = FEED_FIELDS
) -> DataFrame:
    """For each pair of fields, count the rows where they are equal or only one is populated.

    Each row is encoded as a pattern mapping each field to the index of the first field with the
    same value. Patterns have low cardinality, so pairs are compared on pattern counts, not on rows.
    """
    names = sorted(fields)

    def build_first_match_sql(index: int) -> str:
        branches = " ".join(f"WHEN `{names[i]}` THEN {i}Y" for i in range(index + 1))
        return f"CASE `{names[index]}` {branches} END"

    pattern_sql = (
        f"array({', '.join(map(build_first_match_sql, range(len(names))))}) AS pattern"
    )
    pattern_counts = count_by(df.selectExpr(pattern_sql), ["pattern"])
    # A zero-count placeholder ensures that every pair is listed even when the input is empty.
    placeholder = create_local_dataframe(
        df.sparkSession, [([], 0)], "pattern array<byte>, n long"
    )

    pairs_sql = ", ".join(
        f"struct('{name_a}', '{name_b}', {a}, {b})"
        for (a, name_a), (b, name_b) in combinations(enumerate(names), 2)
    )
    a = get("pattern", col("a"))
    b = get("pattern", col("b"))
    return (
        pattern_counts.union(placeholder)
        .selectExpr("*", f"inline(array({pairs_sql})) AS (field_a, field_b, a, b)")
        .groupBy("field_a", "field_b")
        .agg(
            sum_where(a.isNotNull() & b.isNotNull()).alias("both_filled"),
            sum_where(a == b).alias("equal_rows"),
            sum_where(a.isNotNull() & b.isNull()).alias("only_a"),
            sum_where(a.isNull() & b.isNotNull()).alias("only_b"),
        )
        .withColumn("equal_pct", percent("equal_rows", "both_filled"))
    )


def profile_partitions(snapshots: DataFrame) -> DataFrame:
    """Return partition count, size and skew statistics per date and location depth."""
    partitions = rollup_counts(
        conform_location(snapshots), LOCATION_KEYS, [DATE_COLUMN]
    ).filter("depth > 0")
    size_histogram = count_by(
        partitions.withColumnRenamed("n", "size"), [DATE_COLUMN, "depth", "size"]
    )
    # N rows yield fewer than sqrt(2N) distinct partition sizes, few enough to sort in one task.
    window = Window.partitionBy(DATE_COLUMN, "depth")
    is_at_or_above_median = F.sum("n").over(window.orderBy("size")) * 2 >= F.sum(
        "n"
    ).over(window)
    size = col("size")
    return (
        size_histogram.withColumn("past_half", is_at_or_above_median)
        .groupBy(DATE_COLUMN, "depth")
        .agg(
            F.sum("n").alias("partition_count"),
            sum_where(size < SMALL_PARTITION_ROWS).alias("small_partitions"),
            F.min(when(col("past_half"), size)).alias("median_rows"),
            F.max(size).alias("max_rows"),
            percent(F.max(size), F.sum(size * col("n"))).alias("max_pct"),
        )
    )
