"""Multi-index hashing within one shard of vectors (Norouzi, Punjani and Fleet, CVPR 2012).

Each code is split into ``SUBSTRINGS`` substrings, each with its own hash table. If two codes differ
in ``SUBSTRINGS * level + remainder`` bits, then by the pigeonhole principle one of the first
``remainder + 1`` substrings differs in at most ``level`` bits, or another differs in fewer. Probing
only those keys therefore retrieves every code within a given Hamming radius.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np

from hopstrata.llm.arrays import lengths_to_offsets, segment_indices

SUBSTRINGS = 12
SUBSTRING_BITS = 12
CODE_BITS = SUBSTRINGS * SUBSTRING_BITS

_KEYS = np.arange(2**SUBSTRING_BITS)
_FLIP_MASKS = [
    _KEYS[np.bitwise_count(_KEYS) == level] for level in range(SUBSTRING_BITS + 1)
]
_TABLE_OFFSETS = np.arange(SUBSTRINGS) << SUBSTRING_BITS
_ROTATION_ITERATIONS = 20


def learn_rotation(sample: np.ndarray) -> np.ndarray:
    """Learn a rotation that minimises the sample's binary quantisation error.

    Uses iterative quantisation (ITQ), which alternates between binarising the projections and
    solving the orthogonal Procrustes problem (Gong and Lazebnik, CVPR 2011).
    """

    def orthogonalize(matrix: np.ndarray) -> np.ndarray:
        u, _, vt = np.linalg.svd(matrix, full_matrices=False)
        return u @ vt

    unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centred = unit_vectors - unit_vectors.mean(axis=0)
    rotation = orthogonalize(
        np.random.default_rng(0).normal(size=(sample.shape[1], CODE_BITS))
    )
    for _ in range(_ROTATION_ITERATIONS):
        # Add the previous rotation to preserve directions that the sample does not constrain.
        rotation = orthogonalize(centred.T @ np.sign(centred @ rotation) + rotation)
    return rotation


def encode(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Encode each vector as a row of binary substrings, stored as 16-bit integers."""
    bits = (vectors @ rotation > 0).reshape(-1, SUBSTRINGS, SUBSTRING_BITS)
    return (bits @ 2 ** np.arange(SUBSTRING_BITS)).astype("<u2")


def hamming_radius(cosine: float, slack: float) -> int:
    """Return the expected Hamming distance at this cosine, plus ``slack`` standard deviations."""
    flip_prob = math.acos(min(max(cosine, -1), 1)) / math.pi
    stddev = math.sqrt(CODE_BITS * flip_prob * (1 - flip_prob))
    return min(math.ceil(CODE_BITS * flip_prob + slack * stddev), CODE_BITS)


class MultiIndex:
    """Per-substring hash tables for a shard's codes, stored contiguously."""

    def __init__(self, codes: np.ndarray):
        keys = (codes + _TABLE_OFFSETS).astype(np.uint16).ravel()
        self.members = np.argsort(keys, kind="stable") // SUBSTRINGS
        self.sizes = np.bincount(keys, minlength=SUBSTRINGS << SUBSTRING_BITS)
        self.starts = lengths_to_offsets(self.sizes)
        self.code_words = codes.view(np.uint64).T.copy()

    def within(
        self, code: np.ndarray, get_radius: Callable[[], int]
    ) -> Iterator[np.ndarray]:
        """Yield batches of row indices within the Hamming radius, probing the nearest keys first.

        The caller may shrink the radius between batches.
        """
        unseen = np.ones(self.code_words.shape[1], bool)
        query_keys = (code + _TABLE_OFFSETS)[:, None]
        query_words = code.view(np.uint64)[:, None]
        for level, masks in enumerate(_FLIP_MASKS):
            num_tables = (radius := get_radius()) - level * SUBSTRINGS + 1
            if num_tables <= 0:
                return
            keys = (query_keys[:num_tables] ^ masks).ravel()
            probed = np.zeros_like(unseen)
            probed[
                self.members.take(
                    segment_indices(self.starts.take(keys), self.sizes.take(keys))
                )
            ] = True
            candidates = np.flatnonzero(probed & unseen)
            unseen &= ~probed
            diff_counts = np.bitwise_count(
                self.code_words.take(candidates, axis=1) ^ query_words
            )
            yield candidates.compress(diff_counts.sum(axis=0, dtype=np.uint8) <= radius)
