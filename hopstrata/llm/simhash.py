"""Find near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    isnull,
    lower,
    lpad,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from hopstrata.llm.bk_forest import find_hamming_edges
from hopstrata.llm.graph import find_connected_components, with_root
from hopstrata.llm.rows import prepare_for_python_udf, resample_rows
from hopstrata.operators.joins import salted_join
from hopstrata.storage.workspace import materialize_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the text's XXH64 shingle hashes.

    The text is split on ASCII whitespace and only A to Z are lowercased. Every occurrence of a
    shingle counts. A text shorter than ``shingle_words`` words forms a single shingle; a null text
    or one without words has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash_bits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            fingerprints = (
                _compute_fingerprint(text.as_py() or b"", shingle_words)
                for text in texts
            )
            yield pa.array(np.frombuffer(b"".join(fingerprints), np.int64))

    return simhash_bits(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, hexadecimal ``fingerprint`` and ``component_id`` of each row.

    Fingerprints that differ by at most ``max_distance`` bits are linked, and ``component_id`` is
    the smallest id in the connected component. Only ``doc_id`` and ``text`` are read. Duplicate
    rows are preserved. Rows with a null id are linked as usual, and a component containing only
    such rows has a null ``component_id``.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        "key.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id per near-duplicate group, with all its columns."""
    grouped_df = _assign_groups(docs, shingle_words, max_distance)
    target_counts_df = grouped_df.groupBy("key").agg(
        count("*").alias("rows"), F.max(expr("int(key = first)")).alias("copies")
    )
    return resample_rows(docs, _row_key(), target_counts_df)


def _row_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its group's canonical key as ``first``.

    Only distinct fingerprints are searched, so exact duplicates add no search cost.
    """
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    texts_df = prepare_for_python_udf(docs.select("doc_id", "text"))
    fingerprints_df = materialize_to_parquet(
        texts_df.select(_row_key().alias("key"), fingerprint)
    )
    sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key")
    distinct_df = materialize_to_parquet(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("order"))
    )
    components_df = find_connected_components(
        find_hamming_edges(distinct_df.select("fingerprint"), max_distance)
    )
    members_df = with_root(distinct_df, "fingerprint", components_df)
    canonical_df = members_df.groupBy("root").agg(F.min("order")["key"].alias("first"))
    groups_df = salted_join(
        members_df.select("fingerprint", "root"), canonical_df, ["root"]
    )
    return salted_join(fingerprints_df, groups_df.drop("root"), ["fingerprint"])


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
