"""Format conversations for training and compute their loss spans.

Each turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``. Instead of concatenating strings, a task
computes each segment's length and offset and scatters the batch's bytes into one Arrow buffer.

Every ``<|`` in a role or text is escaped by inserting a backslash, as are ``<\\|``, ``<\\\\|`` and
so on. This prevents marker injection, and removing one backslash restores the original text.
"""

from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    collect_list,
    expr,
    flatten,
    instr,
    isnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
)

from hopstrata.llm.arrays import MAX_SLICE_BYTES, lengths_to_offsets, get_string_buffers
from hopstrata.llm.rows import text_or_empty
from hopstrata.operators.ordering import with_running_total

TURN_START = "<|im_start|>"
ROLE_END = "\n"
TURN_END = "<|im_end|>\n"

_ASSEMBLED_SCHEMA = (
    "struct<text: string, loss_spans: array<struct<start: long, length: long>>>"
)


def format_conversations(
    turns: DataFrame,
    loss_roles: Collection[str] = ("assistant",),
    part_bytes: int = 2**22,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, ``whole``, the formatted ``text`` and ``loss_spans``, the
    zero-based UTF-8 byte ranges of the text of each turn in ``loss_roles``. A conversation smaller
    than ``part_bytes`` produces one row with ``whole`` set to true. Larger ones are split at turn
    boundaries into parts of about that size, which are built by separate tasks. Concatenating them
    in ``part`` order gives the full conversation.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form a single
    conversation. Null turn numbers sort last. Rows with duplicate turn numbers are all kept,
    ordered by role and text. Empty input produces empty output.
    """
    role = text_or_empty("role")
    text = text_or_empty("text")
    single_line_role = _replace(_replace(role, "&", "&amp;"), "\n", "&#10;")
    marker_bytes = len(TURN_START + ROLE_END + TURN_END)
    escaped = turns.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        _escape(single_line_role).alias("role"),
        _escape(text).alias("text"),
        role.isin(*loss_roles).alias("in_loss"),
    ).withColumn("bytes", octet_length("role") + octet_length("text") + marker_bytes)
    sort_keys = ["unnumbered", "turn", "role", "text"]
    with_offsets = with_running_total(escaped, ["conv_id"], sort_keys, "bytes", "end")
    parts = with_offsets.groupBy(
        "conv_id", expr(f"(end - bytes) div {part_bytes}").alias("part")
    ).agg(
        (F.max("end") < part_bytes).alias("whole"),
        sort_array(collect_list(struct("end", "role", "text", "in_loss"))).alias(
            "turns"
        ),
    )
    assembled = parts.withColumn(
        "assembled", arrow_udf(_assemble, _ASSEMBLED_SCHEMA)("turns")
    )
    return assembled.select("conv_id", "part", "whole", "assembled.*")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = _unescape(substring_index(turn, ROLE_END, 1))
        start = instr(turn, ROLE_END)
        text = substring(turn, start + 1, length(turn) - start - len(TURN_END))
        role = _replace(_replace(role, "&#10;", "\n"), "&amp;", "&")
        return struct(role.alias("role"), _unescape(text).alias("text"))

    raw_turns = split(formatted, rf"\Q{TURN_START}\E")
    return transform(F.filter(raw_turns, lambda turn: turn != ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""

    def extract_spans(data: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: _unescape(
                substring(data, span["start"] + 1, span["length"]).cast("string")
            ),
        )

    # Wrap the text in a single-element array so it is cast once rather than once per span.
    return flatten(transform(array(formatted.cast("binary")), extract_spans))


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*\|)", "<")


def _assemble(parts: pa.Array) -> pa.Array:
    """Build the formatted text and loss spans for each list of escaped turns in a batch."""
    turns = parts.flatten()
    turn_offsets = lengths_to_offsets(parts.value_lengths().to_numpy())
    role_bytes, role_offsets = get_string_buffers(turns.field("role"))
    text_bytes, text_offsets = get_string_buffers(turns.field("text"))

    # Build a length matrix with one row per turn and a column for each of its five segments.
    role_lengths = np.diff(role_offsets)
    text_lengths = np.diff(text_offsets)
    segment_lengths = (
        len(TURN_START),
        role_lengths,
        len(ROLE_END),
        text_lengths,
        len(TURN_END),
    )
    lengths = np.column_stack(np.broadcast_arrays(*segment_lengths))
    offsets = lengths_to_offsets(lengths.ravel())
    starts = offsets[:-1].reshape(lengths.shape)

    buffer = pa.allocate_buffer(int(offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for positions, marker in zip(
        starts.T[::2], (TURN_START, ROLE_END, TURN_END), strict=True
    ):
        output[positions[:, None] + np.arange(len(marker))] = np.frombuffer(
            marker.encode(), np.uint8
        )
    _scatter(output, starts[:, 1], role_bytes, role_offsets)
    _scatter(output, starts[:, 3], text_bytes, text_offsets)

    part_offsets = offsets[turn_offsets * len(segment_lengths)]
    formatted = pa.LargeStringArray.from_buffers(
        len(parts), pa.py_buffer(part_offsets), buffer
    )
    loss_mask = turns.field("in_loss").to_numpy(zero_copy_only=False)
    relative_starts = starts[:, 3] - np.repeat(part_offsets[:-1], np.diff(turn_offsets))
    spans = pa.StructArray.from_arrays(
        [relative_starts[loss_mask], text_lengths[loss_mask]], ["start", "length"]
    )
    loss_spans = pa.ListArray.from_arrays(
        lengths_to_offsets(loss_mask)[turn_offsets], spans
    )
    return pa.StructArray.from_arrays([formatted, loss_spans], ["text", "loss_spans"])


def _scatter(
    output: np.ndarray, starts: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> None:
    """Copy segments of ``data`` to ``starts`` in ``output``, in chunks to bound index memory."""
    shifts = starts - offsets[:-1]
    for low in range(0, len(data), MAX_SLICE_BYTES):
        high = min(low + MAX_SLICE_BYTES, len(data))
        lengths = np.diff(np.clip(offsets, low, high))
        output[np.repeat(shifts, lengths) + np.arange(low, high)] = data[low:high]
