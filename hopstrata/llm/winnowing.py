"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

A rolling hash is computed for each n-gram of ``gram`` characters. The minimum of every ``window``
consecutive hashes is selected along with its position, taking the rightmost on ties.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    concat_ws,
    lit,
    size,
    try_divide,
    zip_with,
)

from hopstrata.llm.arrays import code_points, lengths_to_offsets, iter_text_batches
from hopstrata.llm.rows import prepare_for_python_udf, text_or_empty

# Pack a 48-bit hash and a 16-bit in-block position into a uint64 so one minimum also breaks ties.
_POSITION_BITS = 16
_BLOCK_SIZE = 2**_POSITION_BITS
_POSITION_MASK = np.uint64(_BLOCK_SIZE - 1)
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Winnowing:
    """Fingerprints texts so that any shared substring of ``guarantee`` characters shares a hash.

    Shared substrings shorter than ``gram`` are treated as noise and never match.
    """

    gram: int = 16
    window: int = 33

    def __post_init__(self) -> None:
        if min(self.gram, self.window) < 1 or self.guarantee > _BLOCK_SIZE // 2:
            raise ValueError(
                f"gram and window must be positive, and {_BLOCK_SIZE // 2} at most in all"
            )

    @property
    def guarantee(self) -> int:
        return self.gram + self.window - 1

    def fingerprint(self, text: Column | str) -> Column:
        """Return a text's selected ``hashes`` and their ``positions`` (0-based, in code points).

        Null or empty text yields no hashes. Text too short for a full window yields one: its
        minimum hash, or the hash of the entire text if it has fewer than ``gram`` characters.
        """
        # Capture only the ints in the closure: this class uses modules that executors may lack.
        gram, window = self.gram, self.window

        @arrow_udf("struct<hashes: array<long>, positions: array<int>>")
        def winnow(texts: pa.Array) -> pa.Array:
            winnower = _BlockWinnower(gram, window)
            fingerprints = [
                winnower.choose(text)
                for batch in iter_text_batches([texts])
                for text in batch
            ]
            offsets = lengths_to_offsets([pairs.shape[1] for pairs in fingerprints])
            hashes, positions = np.hstack(fingerprints)
            list_arrays = [
                pa.ListArray.from_arrays(offsets, v)
                for v in (hashes, np.int32(positions))
            ]
            return pa.StructArray.from_arrays(list_arrays, ["hashes", "positions"])

        return winnow(text_or_empty(text))

    def fingerprint_documents(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``fingerprint`` for each row, including duplicates and null ids."""
        texts = prepare_for_python_udf(docs.select("doc_id", "text"))
        return texts.select("doc_id", self.fingerprint("text").alias("fingerprint"))


def jaccard_similarity(one: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(one["hashes"], other["hashes"]))
    union_size = size(array_union(one["hashes"], other["hashes"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def find_matching_positions(one: Column, other: Column) -> Column:
    """Pair each ``position`` of a shared hash with its first ``other_position`` in ``other``."""

    @arrow_udf("array<struct<position: int, other_position: int>>")
    def align(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch, right_batch, strict=True)
        matches = [
            list(_iter_matching_positions(left.as_py(), right.as_py()))
            for left, right in pairs
        ]
        match_type = pa.struct({"position": pa.int32(), "other_position": pa.int32()})
        return pa.array(matches, pa.list_(match_type))

    return align(one, other)


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` tokens, with hexadecimal hashes."""
    tokens = zip_with(
        fingerprint["positions"],
        fingerprint["hashes"],
        lambda position, hash_value: concat_ws(":", position, F.hex(hash_value)),
    )
    return array_join(tokens, " ")


def _iter_matching_positions(one: dict, other: dict) -> Iterator[tuple[int, int]]:
    first_positions = dict(
        zip(other["hashes"][::-1], other["positions"][::-1], strict=True)
    )
    for hash_value, position in zip(one["hashes"], one["positions"], strict=True):
        if hash_value in first_positions:
            yield position, first_positions[hash_value]


class _BlockWinnower:
    """Winnows text in overlapping blocks to bound the size of the intermediate arrays."""

    def __init__(self, gram: int, window: int):
        self.gram, self.window = gram, window
        self.powers = np.cumprod(np.full(_BLOCK_SIZE, _HASH_BASE, np.uint64))
        self.inverse_powers = np.cumprod(
            np.full(_BLOCK_SIZE, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self.places_from_right = _POSITION_MASK - np.arange(
            _BLOCK_SIZE, dtype=np.uint64
        )

    def choose(self, text: str) -> np.ndarray:
        """Return a (2, n) array with the selected hashes in row 0 and their positions in row 1."""
        overlap = self.gram + self.window - 2
        selected = [np.empty((2, 0), np.int64)]
        last_position = -1
        for start in range(
            0, max(len(text) - overlap, bool(text)), _BLOCK_SIZE - overlap
        ):
            keys = self._window_minima(
                self._keys(code_points(text[start : start + _BLOCK_SIZE]))
            )
            positions = (~keys & _POSITION_MASK).view(np.int64) + start
            pairs = np.array([(keys >> _POSITION_BITS).view(np.int64), positions])
            selected.append(pairs[:, int(positions[0] == last_position) :])
            last_position = positions[-1]
        return np.concatenate(selected, axis=1)

    def _keys(self, char_codes: np.ndarray) -> np.ndarray:
        """Compute rolling n-gram hashes from prefix sums and pack positions into the low bits."""
        gram = min(self.gram, len(char_codes))
        prefix_sums = np.zeros(len(char_codes) + 1, np.uint64)
        np.cumsum(
            (char_codes + 1) * self.powers[: len(char_codes)], out=prefix_sums[1:]
        )
        keys = prefix_sums[gram:] - prefix_sums[:-gram]
        keys *= self.inverse_powers[: len(keys)]
        keys ^= keys >> 31
        keys *= _HASH_MIX_MULTIPLIER
        keys &= ~_POSITION_MASK
        keys |= self.places_from_right[: len(keys)]
        return keys

    def _window_minima(self, keys: np.ndarray) -> np.ndarray:
        """Compute the distinct sliding-window minima by repeatedly doubling each key's span."""
        window, span = min(self.window, len(keys)), 1
        while span < window:
            step = min(span, window - span)
            keys = np.minimum(keys[:-step], keys[step:])
            span = span + step
        return keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
