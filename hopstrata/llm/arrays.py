"""NumPy views of Arrow string arrays for character- and byte-level processing on executors."""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Keep slices small: intermediate arrays are tens of times larger than the input text.
MAX_SLICE_BYTES = 2**19


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def build_lowercase_table(character_class: str) -> np.ndarray:
    """Build a lookup table mapping code points in the regex class to lowercase and others to 0."""
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_code_points[0xD800:0xE000] = 0
    characters = all_code_points.tobytes().decode("utf-32-le")
    # Unlike ``str.lower``, Arrow maps each character to exactly one, which preserves positions.
    lowercase = code_points(pc.utf8_lower(characters).as_py())
    table = np.zeros_like(all_code_points)
    for match in regex.finditer(f"{character_class}+", characters):
        table[match.start() : match.end()] = lowercase[match.start() : match.end()]
    return table


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of the given segments."""
    shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shifts + np.arange(len(shifts))


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of ``texts`` and the string offsets into it."""
    _, offsets, data = (texts := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Split ``texts`` into slices that exceed ``max_bytes`` by at most their last string."""
    slice_ids = get_string_buffers(texts)[1][:-1] // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def iter_text_batches(batches: Iterator[pa.Array]) -> Iterator[list[str]]:
    """Yield a task's texts as lists of Python strings, one slice at a time."""
    for texts in batches:
        for row_slice in iter_text_slices(texts):
            yield texts[row_slice].to_pylist()
