"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from hopstrata.llm.arrays import (
    lengths_to_offsets,
    segment_indices,
    get_string_buffers,
    iter_text_slices,
)
from hopstrata.llm.rows import prepare_for_python_udf, text_or_empty

SEQUENCE_TOKENS = 2048
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SLICE_BYTES = 1_500_000
_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_WORD_LENGTH = 40

# A byte-level pre-tokenizer never splits these words, and maps non-printable bytes to U+0100 and up.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-џ]+")
_NON_PRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_CODE_POINT = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}

# The final UTF-8 byte of each whitespace character.
_WHITESPACE_LAST_BYTES = [
    chr(code_point).encode()[-1]
    for code_point in range(0x3001)
    if chr(code_point).isspace()
]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split the ids into pieces of ``max_tokens``.

    Only the first piece may be shorter. Returns ``doc_id``, ``piece``, ``start``, ``length`` and
    ``ids`` as little-endian 32-bit integers. A null or empty text yields only ``end_id``. Duplicate
    rows and rows with a null id are processed as usual; other columns are ignored.

    ``tokenizer_file`` is read only on the driver, by default from the ``TOKENIZER_DIR`` directory.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = path.read_text("utf-8")
    can_encode_by_word = _can_split_at_word_ends(json.loads(tokenizer_json))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_json)
        encode = encoder.encode_by_word if can_encode_by_word else encoder.encode
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                ids, lengths = encode(batch["text"][row_slice])
                terminated_ids = np.insert(ids, np.cumsum(lengths), end_id)
                yield _build_piece_batch(
                    batch["doc_id"][row_slice], terminated_ids, lengths + 1, max_tokens
                )

    texts_df = prepare_for_python_udf(
        docs.select("doc_id", text_or_empty("text").alias("text"))
    )
    piece_schema = StructType.fromDDL("piece int, start long, length long, ids binary")
    return texts_df.mapInArrow(
        tokenize_batches, StructType([texts_df.schema["doc_id"], *piece_schema])
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = segment_indices(0, piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_tokens
    )
    lengths = np.minimum(ends, max_tokens)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": np.int32(piece_indices),
            "start": ends - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )


def _can_split_at_word_ends(config: dict) -> bool:
    """Return whether splitting a text with ``_find_word_ends`` leaves its token ids unchanged."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and all(
            re.fullmatch(r"<[^\s.,]+>", t["content"]) and not t["rstrip"]
            for t in added_tokens
        )
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 offsets after a word, its full stop or comma, or a single newline."""
    lead_byte = data[:-2]
    last_byte = data[1:-1]
    next_byte = data[2:]
    # Two-byte characters from U+00C0 up are never whitespace, regardless of their final byte.
    after_non_whitespace = ~np.isin(np.arange(256), _WHITESPACE_LAST_BYTES)[
        last_byte
    ] | ((lead_byte >= 0xC3) & (lead_byte <= 0xDF))
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_end = np.zeros(len(data) + 1, bool)
    is_end[2:-1] = after_non_whitespace & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    is_end[2:-1] |= is_letter[1:-1] & (
        (next_byte == ord(".")) | (next_byte == ord(","))
    )
    is_end[2:-1] |= is_end[1:-2] & (last_byte == ord("\n")) & is_letter[2:]
    return is_end


class _Encoder:
    """Encodes texts into a flat array of token ids and a token count for each text."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.byte_names = [
            chr(_BYTE_TO_CODE_POINT.get(byte, byte)) for byte in range(256)
        ]
        self.tokenize_word = self.tokenizer.model.tokenize
        self.remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _concat_token_ids(map(self._text_ids, texts.to_pylist()))

    def encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the same result as ``encode``, tokenizing only words not cached by this task."""
        data, text_offsets = get_string_buffers(texts)
        is_boundary = _find_word_ends(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
        )

        dict_encoded = words.dictionary_encode()
        get_cached = self.remembered.get
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids, lengths = _concat_token_ids(
            get_cached(word) or self._word_ids(word) for word in distinct_words
        )
        indices = dict_encoded.indices.to_numpy()
        tokens_per_word = lengths.take(indices)
        tokens_per_text = np.diff(
            lengths_to_offsets(tokens_per_word)[
                np.searchsorted(boundaries, text_offsets)
            ]
        )
        return (
            ids.take(
                segment_indices(
                    lengths_to_offsets(lengths).take(indices), tokens_per_word
                )
            ),
            tokens_per_text,
        )

    def _text_ids(self, text: str) -> bytes:
        return array(
            "I", self.tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _word_ids(self, word: str) -> bytes:
        """Encode one word. Plain words go directly to the tokenizer's model, which is 3x faster."""
        if _PLAIN_WORD.fullmatch(word):
            byte_level_word = word.encode().decode("latin-1").translate(self.byte_names)
            ids = array(
                "I", [token.id for token in self.tokenize_word(byte_level_word)]
            ).tobytes()
        else:
            ids = self._text_ids(word)
        if (
            len(word) <= _MAX_CACHED_WORD_LENGTH
            and len(self.remembered) < _MAX_CACHED_WORDS
        ):
            self.remembered[word] = ids
        return ids


def _concat_token_ids(encoded: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    encoded = list(encoded)
    ids = np.frombuffer(b"".join(encoded), np.uint32).astype("<u4", copy=False)
    return ids, np.fromiter(map(len, encoded), np.int64) // ids.itemsize
