"""Count, percentage, filter and sort helpers shared by all reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    grouping_id,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from hopstrata.feed import DATE_COLUMN
from hopstrata.operators.joins import join_on, salted_join


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as an unrounded percentage, or null if ``denominator`` is 0."""
    return try_divide(numerator, denominator) * 100


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` for each group in ``df``. Null keys form their own group."""
    return df.groupBy(*keys).agg(count("*").alias("n"))


def sum_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up counts to the coarser grain given by ``keys``."""
    return counts.groupBy(*keys).agg(F.sum("n").alias("n"))


def sum_where(condition: Column) -> Column:
    """Sum ``n`` over the rows that satisfy ``condition``, giving 0 if none do."""
    return F.sum(when(condition, col("n")).otherwise(0))


def rollup_counts(
    df: DataFrame, levels: Sequence[str], group_keys: Sequence[str]
) -> DataFrame:
    """Count rows by ``group_keys`` and each prefix of ``levels``, including the empty prefix.

    ``depth`` is the number of levels in use and distinguishes a subtotal from a real null group.
    The grouping sets expand only the finest-grained counts, not the input rows.
    """
    keys = [*group_keys, *levels]
    grouping_sets = [
        keys[: len(group_keys) + depth] for depth in range(len(levels) + 1)
    ]
    depth = len(levels) - bit_count(grouping_id())
    leaf_counts = count_by(df, keys)
    return leaf_counts.groupingSets(grouping_sets, *keys).agg(
        depth.alias("depth"), F.sum("n").alias("n")
    )


def grand_total(counts: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Sum the counts into ``total``, overall or by ``group_keys``. An empty sum is 0."""
    return counts.groupBy(*group_keys).agg(coalesce(F.sum("n"), lit(0)).alias("total"))


def with_total(counts: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Add the ``total`` count, overall or by ``group_keys``, to each row.

    Only partial sums are shuffled, whereas a window would move all groups into a single task.
    """
    totals = grand_total(counts, group_keys)
    if not group_keys:
        return counts.withColumn("total", totals.scalar())
    if tuple(group_keys) == (DATE_COLUMN,):
        # Safe to broadcast: at most one row per calendar day.
        return join_on(counts, broadcast(totals), group_keys)
    return salted_join(counts, totals, group_keys)


def with_share(counts: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Add ``pct``, each count as a percentage of the total."""
    return (
        with_total(counts, group_keys)
        .withColumn("pct", percent("n", "total"))
        .drop("total")
    )


def filter_by_min_count(counts: DataFrame, min_count: int = 1) -> DataFrame:
    """Keep groups with at least ``min_count`` rows. Add percentages first to use the full total."""
    return counts.filter(col("n") >= min_count)


def key_order(keys: Sequence[str]) -> list[Column]:
    """Return sort expressions for ``keys``: ascending by code point, with nulls last."""
    return [asc_nulls_last(key) for key in keys]


def count_order(keys: Sequence[str]) -> list[Column]:
    """Return sort expressions for descending count, with ``keys`` as deterministic tie-breakers."""
    return [desc("n"), *key_order(keys)]


def most_frequent(value_col: str) -> Column:
    """Aggregate to the non-null value with the highest count ``n``, taking the smallest on ties."""
    return min_by(
        value_col, when(col(value_col).isNotNull(), struct(-col("n"), value_col))
    )
