"""Round-trip and brute-force tests for tokenization and packing. All texts are synthetic."""

import os
import random
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from hopstrata.llm.bin_packing import best_fit_decreasing, fix_dominant_bins, plan_bins
from hopstrata.llm.packing import assemble_sequences, pack_pieces
from hopstrata.llm.queries import packed_pieces, build_packing_manifest
from hopstrata.llm.tables import DOCUMENTS
from hopstrata.llm.tokens import DEFAULT_TOKENIZER, tokenize_into_pieces
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    load_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, data_dir, collect_dicts, collect_tuples


def reference_chunks(docs, max_tokens=2048, tokenizer_name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokenizer_name))
    )
    for doc in docs:
        token_ids = np.array(
            [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for piece_index, end in enumerate(range(len(token_ids), 0, -max_tokens)[::-1]):
            start = max(end - max_tokens, 0)
            yield doc["doc_id"], piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def assert_valid_packing(manifest_df, docs):
    rows = collect_tuples(manifest_df)
    sequence_lengths = defaultdict(int)
    assert_same_rows(
        [row[:5] for row in rows],
        [(*p[:4], crc32(p[4])) for p in reference_chunks(docs)],
    )
    for *_, length, _, sequence_id, offset in sorted(rows, key=lambda row: row[-1]):
        assert offset == sequence_lengths[sequence_id] <= 2048 - length
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths.values()) / 2048 + 1


def count_item_sizes(plan):
    return sum(
        (Counter({size: count * b.count}) for b in plan for size, count in b.items),
        Counter(),
    )


@cache
def min_bin_count(items, residuals=(), capacity=30):
    if not items:
        return len(residuals)
    candidates = (
        (*residuals[:i], *residuals[i + 1 :], free)
        for i, free in enumerate(residuals)
        if free >= items[0]
    )
    next_states = {
        tuple(sorted((*bins[:-1], bins[-1] - items[0])))
        for bins in (*candidates, (*residuals, capacity))
    }
    return min(min_bin_count(items[1:], state) for state in next_states)


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, items_per_bin = random.Random(1), Counter()
    for _ in range(400):
        items = Counter(rng.randint(5, rng.choice([13, 18, 30])) for _ in range(8))
        fixed, remaining = fix_dominant_bins(items, 30)
        assert count_item_sizes(fixed) + Counter(remaining) == items and all(
            b.room >= 0 for b in fixed
        )
        min_total_bins, min_remaining_bins = (
            min_bin_count(tuple(sorted(Counter(c).elements())[::-1]))
            for c in (items, remaining)
        )
        assert sum(bins.count for bins in fixed) + min_remaining_bins == min_total_bins
        items_per_bin.update(sum(count for _, count in bins.items) for bins in fixed)
    assert set(items_per_bin) == {1, 2, 3}


def test_best_fit_on_counts_matches_per_item_best_fit():
    rng = random.Random(2)
    for _ in range(50):
        items, residuals = (
            Counter({rng.randint(1, 60): rng.randint(1, 30) for _ in range(9)}),
            [],
        )
        for item in sorted(items.elements(), reverse=True):
            if not (candidates := [free for free in residuals if free >= item]):
                residuals.append(100)
            residuals[residuals.index(min(candidates, default=100))] -= item
        plan = best_fit_decreasing(items, 100)
        assert [b.room for b in plan for _ in range(b.count)] == sorted(residuals)
        assert count_item_sizes(plan) == items


def test_trillion_piece_plan_is_compact_with_low_padding():
    counts = {length: int(3e9 * 0.997**length) for length in range(1, 2049)}
    plan = plan_bins(counts, 2048)
    assert len(plan) < 4 * 2048
    assert sum(b.room * b.count for b in plan) < 0.001 * 2048 * sum(
        b.count for b in plan
    )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(3)
    fragments = [
        *"ab Z\n\n.,'s  éЖ×1\t\xa0\u3000🍺",
        "<|endoftext|>",
        "'ll",
        "the",
    ]
    docs = [
        {"doc_id": n, "text": "".join(rng.choices(fragments, k=n % 30))}
        for n in range(5000)
    ]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, docs), Path(os.environ["TOKENIZER_DIR"], name), 8
    )
    assert_same_rows(pieces_df, list(reference_chunks(docs, 8, name)))


def test_packs_sample_data_losslessly_with_low_padding(spark):
    assert_valid_packing(
        packed_pieces(spark, data_dir("sf0.01")), load_sample_rows(DOCUMENTS, "sf0.01")
    )


@pytest.mark.parametrize("docs", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_packs_edge_cases_and_skewed_lengths_losslessly(spark, as_if_large, docs):
    assert_valid_packing(build_packing_manifest(make_documents_df(spark, docs)), docs)


def test_sequences_contain_each_piece_at_its_offset(spark):
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_documents_df(spark, make_edge_case_documents()[-12:]), max_tokens=32
        ),
        32,
    )
    sequences = {
        row["sequence_id"]: row for row in collect_dicts(assemble_sequences(packed_df))
    }
    for piece in collect_dicts(packed_df):
        sequence = sequences[piece["sequence_id"]]
        assert sequence["ids"].startswith(piece["ids"], 4 * piece["offset"])
        assert piece["offset"] in sequence["boundaries"]


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    pieces_df = (
        with_clashing_columns(spark.range(1, 6))
        .drop("length")
        .withColumnRenamed("id", "length")
    )
    assert_same_rows(pack_pieces(pieces_df, 5).drop("sequence_id", "offset"), pieces_df)
    with pytest.raises(ValueError, match="2 pieces have no length between 1 and 3"):
        pack_pieces(pieces_df, 3)
