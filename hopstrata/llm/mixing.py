"""Resample sources to target weights by entropy balancing, using only built-in DataFrame functions.

Each document gets a sampling rate: its expected number of copies. Among the capped rates that meet
every source's target word count, entropy balancing picks those that minimise relative entropy to
sampling each document once (Hainmueller, "Entropy balancing for causal effects", 2012). They have
the form ``min(limit, exp(tilt * size))``, with one Lagrange multiplier ``tilt`` per source, so the
rates of long documents change the most. Newton's method finds the multipliers that minimise the
convex dual, and the rates are then rounded to integer copy counts.

The text is scanned once. Later stages use document counts grouped by source and size.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    floor,
    greatest,
    isnull,
    lag,
    least,
    lit,
    log,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from hopstrata.llm.rows import (
    literal_dataframe,
    resample_rows,
    text_or_empty,
    uniform,
    with_random_rank,
)
from hopstrata.operators.joins import join_on, salted_join
from hopstrata.operators.ordering import with_running_total
from hopstrata.operators.partitioning import repartition_for_parallelism
from hopstrata.storage.workspace import materialize_to_parquet

WORD = r"[^\x20\x09-\x0D]+"

_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100

# Adds a ``weight`` column to a DataFrame of distinct ``source`` values and their ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def cyclic_weights(pattern: Sequence[float]) -> WeightFunction:
    """Assign the weights in ``pattern`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sortable = sources.withColumns({"one": lit(1), "unnamed": isnull("source")})
        weight = lit(list(map(float, pattern)))[
            ((col("place") - 1) % len(pattern)).cast("int")
        ]
        ranked = with_running_total(
            sortable, ["one"], ["unnamed", "source"], "one", "place"
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0
) -> WeightFunction:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weights_df = literal_dataframe(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return join_on(sources, weights_df, ["source"], "left").fillna(
            {"weight": default_weight}
        )

    return assign_weights


@dataclass(frozen=True)
class Mixture:
    """Allocates ``scale`` times the corpus word count across sources, weighted by ``weigh``.

    Each document is sampled at most ``max_copies`` times. Any shortfall caused by this cap is
    redistributed to the other sources by weight until every target is feasible.
    """

    weigh: WeightFunction
    scale: float = 1.5
    max_copies: int = 2

    def plan(self, docs: DataFrame) -> DataFrame:
        """Compute the sampling plan from the ``doc_id``, ``text`` and ``source`` columns only.

        Returns each row's word count (``size``), its source's ``source_size`` and ``target``, the
        sampled word count (``taken``), its ``rate`` and its ``copies``. Null is treated as a
        separate source. Documents with null text or no words are never sampled. Duplicate rows
        count as separate documents. Ties are broken by row hash, so the result is deterministic.
        """
        sampled_words = (col("copies") * col("size")).alias("taken")
        return self._decide(docs).select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "rate",
            "copies",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Resample ``docs`` using the copy counts from ``plan``, preserving all columns."""
        totals = (F.count("*").alias("rows"), F.sum("copies").alias("copies"))
        return resample_rows(
            docs, _row_key(), self._decide(docs).groupBy("key").agg(*totals)
        )

    def _decide(self, docs: DataFrame) -> DataFrame:
        word_count = regexp_count(text_or_empty("text"), lit(WORD)).cast("long")
        texts = repartition_for_parallelism(docs.select("doc_id", "text", "source"))
        doc_sizes = materialize_to_parquet(
            texts.select(_row_key().alias("key"), "source", word_count.alias("size"))
        )
        buckets = materialize_to_parquet(
            doc_sizes.groupBy("source", "size").agg(F.count("*").alias("docs"))
        )
        sources = self._balance(buckets, self._targets(buckets))
        bucket_rates = join_on(buckets, sources, ["source"]).withColumn(
            "rate", self._rate()
        )
        ranked = with_random_rank(doc_sizes, ["source", "size"], uniform("key"))
        extra_copy = (col("rank") < col("extra")).cast("long")
        allocations = salted_join(
            ranked, _round_to_copies(bucket_rates), ["source", "size"]
        )
        return allocations.withColumn("copies", floor("rate") + extra_copy)

    def _targets(self, buckets: DataFrame) -> DataFrame:
        """Compute each source's target word count by water-filling.

        Raises the words per unit of weight until no additional source reaches capacity.
        """
        source_size = F.sum(col("size") * col("docs")).alias("source_size")
        sources = materialize_to_parquet(
            self.weigh(buckets.groupBy("source").agg(source_size))
        )
        weight = col("weight")
        capacity = col("source_size") * self.max_copies
        level, next_level = -1.0, 0.0
        while next_level is not None and next_level > level:
            level = next_level
            is_capped = weight * level >= capacity
            budget = F.sum("source_size") * self.scale - F.sum(
                when(is_capped, capacity).otherwise(0)
            )
            next_level = sources.agg(
                try_divide(budget, F.sum(when(~is_capped, weight)))
            ).first()[0]
        target = least(weight * level, capacity).alias("target")
        return sources.select("source", "source_size", target)

    def _rate(self) -> Column:
        exponent = col("tilt") * col("size")
        max_rate = float(self.max_copies)
        is_capped = col("target") >= col("source_size") * max_rate
        return (
            when((col("size") == 0) | (col("target") <= 0), 0.0)
            .when(is_capped | (exponent >= math.log(max_rate)), max_rate)
            .otherwise(exp(exponent))
        )

    def _balance(self, buckets: DataFrame, sources: DataFrame) -> DataFrame:
        """Solve for each source's ``tilt``. Each pass over the size buckets updates all sources.

        The gradient of the dual is the excess word count, and its Hessian is diagonal. ``low`` and
        ``high`` bracket the solution; a Newton step outside them falls back to bisection.
        """
        tilt, low, high, excess = map(col, ("tilt", "low", "high", "excess"))
        log_uniform_rate = log(try_divide("target", "source_size"))
        sources = sources.withColumns(
            {
                "tilt": lit(0.0),
                "low": least(log_uniform_rate, lit(0.0)) - 1,
                "high": lit(math.log(self.max_copies)),
            }
        )
        state_cols, rate = sources.columns, self._rate()
        expected_words = rate * col("docs") * col("size")
        newton = tilt - try_divide(excess, "curvature")
        safeguarded = when((newton > low) & (newton < high), newton).otherwise(
            (low + high) / 2
        )
        state_updates = {
            "met": F.abs(excess) <= greatest(col("target") * _TOLERANCE, lit(0.5)),
            "low": when(excess < 0, tilt).otherwise(low),
            "high": when(excess > 0, tilt).otherwise(high),
        }
        derivatives = (
            (F.sum(expected_words) - col("target")).alias("excess"),
            F.sum(when(rate < self.max_copies, expected_words * col("size"))).alias(
                "curvature"
            ),
        )
        for _ in range(_MAX_NEWTON_STEPS):
            stats = (
                join_on(buckets, sources, ["source"])
                .groupBy(*state_cols)
                .agg(*derivatives)
            )
            next_tilt = when(col("met"), tilt).otherwise(safeguarded)
            sources = materialize_to_parquet(
                stats.withColumns(state_updates).withColumn("tilt", next_tilt)
            )
            if sources.agg(count_if(~col("met"))).first()[0] == 0:
                return sources.select("source", "source_size", "target", "tilt")
        raise ArithmeticError(f"The rates did not settle in {_MAX_NEWTON_STEPS} steps")


def _row_key() -> Column:
    hashes = (xxhash64(name).alias(f"{name}_hash") for name in ("text", "source"))
    return struct("doc_id", *hashes)


def _round_to_copies(buckets: DataFrame) -> DataFrame:
    """Add ``extra``, the number of documents in each size bucket whose rate is rounded up.

    Fractional remainders carry over from longer to shorter documents, which undershoots the target
    by less than one long document. The shortest remaining documents are rounded up to cover the
    shortfall, and the shortest extra copies are removed to correct any overshoot. A source with n
    words has fewer than sqrt(2n) distinct sizes, so window partitions stay small even for the
    largest source.
    """
    size, num_docs, extra, carried = map(col, ("size", "docs", "extra", "carried"))
    source_window = Window.partitionBy("source")
    base_copies = floor("rate")
    desc_window = source_window.orderBy(size.desc())
    fraction = col("rate") - base_copies
    shortfall = col("target") - F.sum((base_copies * num_docs + extra) * size).over(
        source_window
    )
    available = when(fraction > 0, num_docs - extra).otherwise(0)

    def sum_shorter_sizes(count: Column) -> Column:
        """Sum ``count * size`` over the source's buckets with a smaller document size."""
        return F.sum(count * size).over(source_window.orderBy(size)) - count * size

    def to_doc_count(word_count: Column, max_docs: Column) -> Column:
        rounded = floor(word_count / greatest(size, lit(1)) + 0.5)
        return greatest(least(rounded, max_docs), lit(0))

    # Allow overshoot as long as it can be offset by removing copies of shorter documents.
    margin = least(sum_shorter_sizes(extra + available), size - 1) / 2
    return (
        buckets.withColumn(
            "carried", floor(F.sum(fraction * num_docs).over(desc_window))
        )
        .withColumn(
            "extra", least(carried - lag(carried, 1, 0).over(desc_window), num_docs)
        )
        .withColumn(
            "extra",
            extra
            + to_doc_count(
                shortfall - sum_shorter_sizes(available) + margin, available
            ),
        )
        .withColumn(
            "extra", extra - to_doc_count(-shortfall - sum_shorter_sizes(extra), extra)
        )
        .select("source", "size", "source_size", "target", "rate", "extra")
    )
