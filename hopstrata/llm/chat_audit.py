"""Compute conversation digests to verify that formatting did not drop, add or reorder content."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from hopstrata.llm.chat import extract_loss_texts, parse_turns

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_COLUMNS = {"turns_sha256": "transcript", "loss_sha256": "loss"}


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse the output of ``format_conversations`` and return counts and digests per conversation.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the original text of the loss spans. SHA-256 is
    sequential, so the parts of a long conversation are streamed through a single task in batches.
    """
    text = col("text")
    lines = transform(
        parse_turns(text), lambda t: concat_ws("\n", t.role, t.text, lit(""))
    )
    parts = formatted.withColumns(
        {
            "lines": lines,
            "loss": array_join(extract_loss_texts(text, col("loss_spans")), ""),
        }
    ).select(
        "conv_id",
        "part",
        "whole",
        "loss",
        array_join("lines", "").alias("transcript"),
        size("lines").cast("long").alias("n_turns"),
        length("loss").cast("long").alias("loss_chars"),
        length(text).cast("long").alias("formatted_chars"),
    )
    whole_digests = parts.where("whole").select(
        "conv_id",
        "n_turns",
        sha2("transcript", 256).alias("turns_sha256"),
        "loss_chars",
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    schema = to_arrow_schema(whole_digests.schema)

    def hash_sorted_parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            counts, hashers = dict.fromkeys(_COUNT_COLUMNS, 0), {
                name: sha256() for name in _DIGEST_COLUMNS
            }
            for part in conv_parts:
                counts = {name: count + part[name] for name, count in counts.items()}
                for name, source_column in _DIGEST_COLUMNS.items():
                    hashers[name].update(part[source_column].encode())
            digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **counts, **digests}], schema
            )

    sorted_parts = (
        parts.where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return whole_digests.union(
        sorted_parts.mapInArrow(hash_sorted_parts, whole_digests.schema)
    )
