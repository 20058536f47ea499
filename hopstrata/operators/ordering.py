"""Skew-tolerant window calculations over the ordered rows of a group.

Most groups use a regular window. Hot groups are range-partitioned and scanned in parallel; each
range's results are then combined with one aggregate of the preceding ranges.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from hopstrata.operators.counts import count_by, grand_total
from hopstrata.operators.joins import join_on, salted_join
from hopstrata.operators.partitioning import (
    find_hot_keys,
    key_hash,
    get_shuffle_partitions,
)
from hopstrata.storage.workspace import checkpoint

# Above this many hot keys, range-partition all groups instead of building an IN list.
_MAX_LISTED_KEYS = 1000


@dataclass(frozen=True)
class _AssociativeAggregate:
    """Functions to aggregate a window frame, aggregate a range, and merge two partial results."""

    over_frame: Callable[[Column], Column]
    over_range: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


_LAST = _AssociativeAggregate(
    over_frame=lambda value: last(value, ignorenulls=True),
    over_range=lambda value, order: max_by(value, when(value.isNotNull(), order)),
    combine=lambda earlier, later: coalesce(later, earlier),
)
_SUM = _AssociativeAggregate(
    over_frame=F.sum,
    over_range=lambda value, order: F.sum(value),
    combine=lambda earlier, later: coalesce(earlier + later, earlier, later),
)


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the last non-null ``value`` among the preceding rows of each row's group.

    Equivalent to ``lag`` if ``value`` is never null. ``order`` must be unique within a group.
    """
    return _aggregate_preceding_rows(
        df.withColumn(output_col, value), keys, order, output_col, _LAST
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    time_col: str,
    event_no_col: str,
    state_no_col: str,
) -> DataFrame:
    """Match each event number to the number of its key's latest state at or before the event.

    Ties on time are broken by the highest state number. Events without a state are dropped.
    Both inputs are unioned into one timeline and the state is forward-filled, so each event
    matches at most one state.
    """
    timeline = (
        states.select(
            key, time_col, lit(False).alias("_is_event"), col(state_no_col).alias("_no")
        )
        .union(events.select(key, time_col, lit(True), event_no_col))
        .distinct()
    )
    state_no = when(~col("_is_event"), col("_no"))
    order = [time_col, "_is_event", "_no"]
    forward_filled = with_preceding(
        checkpoint(timeline), [key], order, state_no, state_no_col
    )
    return (
        forward_filled.filter("_is_event")
        .select(col("_no").alias(event_no_col), state_no_col)
        .dropna()
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the inclusive running total of ``value_col``. ``order`` must be unique within a group."""
    preceding_totals = _aggregate_preceding_rows(
        df.withColumn(output_col, col(value_col)), keys, order, output_col, _SUM
    )
    return preceding_totals.withColumn(
        output_col, _SUM.combine(col(output_col), col(value_col))
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``value_col`` for each group.

    50 gives the lower median. Nulls are ignored; ``total`` counts the non-null values. Unlike
    Spark's ``percentile``, this never holds a group's values in memory.
    """
    histogram = checkpoint(
        count_by(df.filter(col(value_col).isNotNull()), [*keys, value_col])
    )
    cumulative = with_running_total(histogram, keys, [value_col], "n", "_rank")
    ranked = salted_join(cumulative, grand_total(histogram, keys), keys)
    return ranked.groupBy(*keys).agg(
        F.max("total").alias("total"),
        *(
            F.min(when(col("_rank") * 100 >= col("total") * pct, col(value_col))).alias(
                name
            )
            for name, pct in percentiles.items()
        ),
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    aggregate: _AssociativeAggregate,
) -> DataFrame:
    """Replace ``value_col`` with its aggregate over the preceding rows of the group."""
    value = col(value_col)

    def aggregate_over_window(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return aggregate.over_frame(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return df.withColumn(value_col, aggregate_over_window(*keys))

    is_hot = (
        key_hash(keys).isin(list(hot_keys))
        if len(hot_keys) <= _MAX_LISTED_KEYS
        else lit(True)
    )
    # Range boundaries are sampled; checkpoint so that both branches below see the same ones.
    range_partitioned = checkpoint(
        df.filter(is_hot)
        .repartitionByRange(get_shuffle_partitions(df.sparkSession), *keys, *order)
        .withColumn("_range", spark_partition_id())
    )
    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        range_partitioned.groupBy("_range", *keys)
        .agg(aggregate.over_range(value, struct(*order)).alias(value_col))
        .select(
            "_range",
            *keys,
            aggregate.over_frame(value).over(preceding_ranges).alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )
    partial_results = range_partitioned.withColumn(
        value_col, aggregate_over_window("_range", *keys)
    )
    # Broadcasts at most one row per range: only its first group can start in an earlier range.
    hot_results = (
        join_on(
            partial_results, broadcast(prefix_aggregates), ["_range", *keys], "left"
        )
        .withColumn(value_col, aggregate.combine(col("_carried"), value))
        .drop("_range", "_carried")
    )
    return (
        df.filter(~is_hot)
        .withColumn(value_col, aggregate_over_window(*keys))
        .unionByName(hot_results)
    )
