"""Pack document pieces into training sequences, aiming to minimize the sequence count.

Pieces are aggregated into a length histogram, whose size is bounded by the sequence capacity.
``bin_packing`` uses it to plan the whole corpus at once, so no space is wasted at partition
boundaries. The n-th piece of each length is then assigned to the n-th planned slot of that length.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from hopstrata.llm.bin_packing import BinGroup, plan_bins
from hopstrata.llm.rows import uniform, with_random_rank
from hopstrata.llm.tokens import SEQUENCE_TOKENS
from hopstrata.session import create_local_dataframe
from hopstrata.storage.workspace import materialize_to_parquet

_SLOT_SCHEMA = (
    "length long, first_rank long, slots long, first_sequence long, times long, at long"
)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, packing contiguously from offset 0.

    Every ``length`` must be between 1 and ``capacity``. Existing ``sequence_id`` and ``offset``
    columns are replaced; all others are preserved. Duplicate rows each get their own slot. Pieces
    of equal length are ordered by row hash, so the result is deterministic and adjacent pieces in
    a sequence are unrelated.
    """
    pieces = materialize_to_parquet(pieces.drop("sequence_id", "offset"))
    length = col("length")
    counts = dict(
        pieces.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )

    nested_df = pieces.select(length, struct("*").alias("row"))
    # Safe to broadcast: a few patterns per length, each with < sqrt(2 * capacity) distinct lengths.
    slots_df = create_local_dataframe(
        pieces.sparkSession, _iter_slots(plan_bins(counts, capacity)), _SLOT_SCHEMA
    )
    return (
        with_random_rank(nested_df, ["length"], uniform(col("row").cast("string")))
        .join(broadcast(slots_df), "length")
        .withColumn("slot", col("rank") - col("first_rank"))
        .filter("slot >= 0 AND slot < slots")
        .selectExpr(
            "row.*",
            "first_sequence + slot div times AS sequence_id",
            "at + slot % times * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with each piece's start offset in ``boundaries``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences_df = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id", ids.alias("ids"), expr("pieces.offset AS boundaries")
    )


def _iter_slots(plan: list[BinGroup]) -> Iterator[tuple[int, ...]]:
    next_rank, next_sequence_id = Counter(), 0
    for bin_group in plan:
        offset = 0
        for length, slots_per_bin in bin_group.items:
            yield length, next_rank[
                length
            ], slots_per_bin * bin_group.count, next_sequence_id, slots_per_bin, offset
            next_rank[length] += slots_per_bin * bin_group.count
            offset += slots_per_bin * length
        next_sequence_id += bin_group.count
