"""Exact edit-distance similarity join that avoids comparing all pairs.

If a string is split into k + 1 segments, k edits leave at least one intact and shift it by at most
k positions. Two strings are therefore candidates only if they share a bucket keyed by such a
segment (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).

A common segment such as "brewing company" fills its bucket with unrelated strings. Strings that
share a segment are similar only if their remainders are, so an oversized bucket is the same problem
on shorter strings. Buckets are split recursively until they are small or cannot be split further.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    reverse,
    sequence,
    split,
    substring,
    when,
    xxhash64,
    zip_with,
)

from hopstrata.operators.joins import salted_join
from hopstrata.storage.workspace import checkpoint, materialize_to_parquet

MAX_BUCKET_ENTRIES = 256


def find_similar_pairs(
    texts: DataFrame,
    blocking_keys: Sequence[str],
    max_edits: int,
    max_bucket_entries: int = MAX_BUCKET_ENTRIES,
) -> DataFrame:
    """Find the ``text_a``, ``text_b`` pairs in each block with ``edits`` from 1 to ``max_edits``.

    ``texts`` must hold distinct rows of ``blocking_keys`` and ``text``. It is read several times.
    """
    final_entries = []
    pending = _build_bucket_entries(texts, blocking_keys, max_edits)
    while True:
        entries = _split_buckets_by_segment(pending, max_edits)
        oversized_buckets = checkpoint(
            _find_oversized_buckets(entries, max_edits, max_bucket_entries)
        )
        if oversized_buckets.isEmpty():
            final_entries.append(entries)
            break
        final_entries.append(
            salted_join(entries, oversized_buckets, ["bucket"], "left_anti")
        )
        entries_to_split = salted_join(
            entries, oversized_buckets, ["bucket"], "left_semi"
        )
        pending = _strip_common_affixes(
            materialize_to_parquet(entries_to_split.distinct())
        )
    return _compare_within_buckets(
        reduce(lambda a, b: a.unionByName(b), final_entries), blocking_keys, max_edits
    )


def _build_bucket_entries(
    texts: DataFrame, blocking_keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Emit each string once as the shorter of a pair, and once per length difference as the longer.

    ``surplus`` holds the length difference and is null on the shorter side. All shorter-side
    strings in a bucket have the same length.
    """
    length_diffs = lit([None, *range(max_edits + 1)])
    return (
        texts.withColumn("surplus", explode(length_diffs))
        .withColumn("rest", col("text"))
        .filter(_shorter_length() >= 0)
        .withColumn("bucket", xxhash64(*blocking_keys, _shorter_length()))
    )


def _shorter_length() -> Column:
    return length("rest") - coalesce("surplus", lit(0))


def _split_buckets_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to one bucket per candidate segment, removing the segment from ``rest``."""
    segment_index = col("_number")
    length_diff = col("surplus")
    # Only matches with at most ``segment_index`` edits before the segment need to be checked.
    edits_after = max_edits - segment_index
    shifts = sequence(
        greatest(-segment_index, length_diff - edits_after),
        least(segment_index, length_diff + edits_after),
    )
    num_segments = max_edits + 1
    start_offset, end_offset = (
        (col("_length") * i / num_segments).cast("int")
        for i in (segment_index, segment_index + 1)
    )
    start, size = col("_start"), col("_size")
    return (
        entries.withColumn("_length", _shorter_length())
        .withColumn("_number", explode(lit(list(range(num_segments)))))
        .withColumn(
            "_shift", explode(when(length_diff.isNull(), lit([0])).otherwise(shifts))
        )
        .withColumns(
            {
                "_start": start_offset + col("_shift") + 1,
                "_size": end_offset - start_offset,
            }
        )
        .filter((start >= 1) & (start + size <= length("rest") + 1))
        .withColumns(
            {
                "bucket": xxhash64(
                    "bucket", segment_index, substring("rest", start, size)
                ),
                "rest": overlay("rest", lit(""), start, size),
            }
        )
        .select(*entries.columns)
    )


def _find_oversized_buckets(
    entries: DataFrame, max_edits: int, max_entries: int
) -> DataFrame:
    """Return the buckets that are too large for pairwise comparison and can still be split."""
    bucket_sizes = (
        entries.filter(_shorter_length() > max_edits)
        .groupBy("bucket")
        .agg(count("*").alias("n"), count("surplus").alias("longer"))
    )
    has_both_sides = col("longer").between(1, col("n") - 1)
    return bucket_sizes.filter((col("n") > max_entries) & has_both_sides).select(
        "bucket"
    )


def _common_prefix_length(text: Column) -> Column:
    """Return an aggregate expression for the length of a group's longest common prefix."""
    min_text_chars = split(F.min(text), "")
    max_text_chars = split(F.max(text), "")
    char_matches = zip_with(
        min_text_chars, max_text_chars, lambda a, b: a.eqNullSafe(b)
    )
    return (array_position(array_append(char_matches, False), False) - 1).cast("int")


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix, which preserves edit distances.

    Without this, buckets of long templated strings would stay oversized for many iterations.
    """
    prefix_length = least(_common_prefix_length(col("rest")), F.min(_shorter_length()))
    suffix_length = least(
        _common_prefix_length(reverse("rest")), F.min(_shorter_length()) - prefix_length
    )
    affix_lengths = entries.groupBy("bucket").agg(
        prefix_length.alias("_head"), suffix_length.alias("_tail")
    )
    stripped = substring(
        "rest", col("_head") + 1, length("rest") - expr("_head + _tail")
    )
    return (
        salted_join(entries, affix_lengths, ["bucket"])
        .withColumn("rest", stripped)
        .drop("_head", "_tail")
    )


def _compare_within_buckets(
    entries: DataFrame, blocking_keys: Sequence[str], max_edits: int
) -> DataFrame:
    join_keys = ["bucket", *blocking_keys]
    is_shorter = col("surplus").isNull()
    shorter = entries.filter(is_shorter).select(*join_keys, col("text").alias("text_a"))
    longer = entries.filter(~is_shorter).select(
        *join_keys, "surplus", col("text").alias("text_b")
    )
    edit_distance = levenshtein("text_a", "text_b", max_edits)
    return (
        salted_join(longer, shorter, join_keys)
        .filter((col("surplus") > 0) | (col("text_a") < col("text_b")))
        .select(*blocking_keys, "text_a", "text_b", edit_distance.alias("edits"))
        .filter(col("edits") > 0)
        .distinct()
    )
