"""Tests for winnowing fingerprints against brute force. All texts are synthetic."""

import pytest
from pyspark.sql.functions import coalesce, lit

from hopstrata.llm.winnowing import (
    Winnowing,
    format_fingerprint,
    jaccard_similarity,
    find_matching_positions,
)
from hopstrata.session import create_local_dataframe
from tests.llm.support import make_documents_df, make_edge_case_documents, generate_text
from tests.support import assert_same_rows, collect_tuples


def fingerprints(spark, winnowing, texts):
    rows = sorted(
        collect_tuples(winnowing.fingerprint_documents(make_documents_df(spark, texts)))
    )
    return [list(zip(fp["positions"], fp["hashes"], strict=True)) for _, fp in rows]


def compare_fingerprints(spark, compare_fn, pairs):
    pairs_df = create_local_dataframe(spark, pairs, "a string, b string")
    fingerprint = Winnowing().fingerprint
    return [
        value
        for (value,) in collect_tuples(
            pairs_df.select(compare_fn(fingerprint("a"), fingerprint("b")))
        )
    ]


@pytest.mark.parametrize(("gram", "window"), [(3, 4), (16, 33)])
def test_selects_rightmost_minimum_hash_per_window(spark, gram, window):
    texts = [
        generate_text(1, 40_000, "ab"),
        "a" * 99,
        "é🍺" * 40,
        *("abcdefghij" * 5)[::7],
        generate_text(2, 12),
    ]
    expected = []
    for text, all_hashes in zip(
        texts, fingerprints(spark, Winnowing(gram, 1), texts), strict=True
    ):
        assert [pos for pos, _ in all_hashes] == list(
            range(max(len(text) - gram + 1, 1))
        )
        pairs = {(text[pos : pos + gram], hash_value) for pos, hash_value in all_hashes}
        assert (
            len(pairs)
            == len(dict(pairs))
            == len({hash_value for _, hash_value in pairs})
        )
        windows = (
            all_hashes[i : i + window]
            for i in range(max(len(all_hashes) - window + 1, 1))
        )
        expected.append(
            sorted({min(hashes, key=lambda p: (p[1], -p[0])) for hashes in windows})
        )
    assert fingerprints(spark, Winnowing(gram, window), texts) == expected


def test_locates_all_shared_passages_of_guaranteed_length(spark):
    length = Winnowing().guarantee
    passages = [generate_text(seed, 30)[:length] for seed in range(200)]
    pairs = [
        (
            generate_text(n, 99, "ABC")[:n] + passage + generate_text(n, 20, "DEF"),
            "0" * 50 + passage + generate_text(n, 9, "12"),
        )
        for n, passage in enumerate(passages)
    ]
    for start, matches in enumerate(
        compare_fingerprints(spark, find_matching_positions, pairs)
    ):
        assert matches and {m["position"] - m["other_position"] for m in matches} == {
            start - 50
        }


def test_jaccard_similarity_reflects_text_overlap(spark):
    text_a = generate_text(1, 2000)
    text_b = generate_text(2, 2000)
    pairs = [
        (text_a, text_a),
        (text_a, text_a[:4000] + text_b[:4000]),
        (text_a, text_b),
        (None, ""),
        ("", "a"),
    ]
    assert compare_fingerprints(spark, jaccard_similarity, pairs) == pytest.approx(
        [1, 1 / 3, 0, 1, 0], abs=0.04
    )


def test_edge_case_fingerprints_match_iff_texts_match(spark):
    rows = make_edge_case_documents()
    docs_df = make_documents_df(spark, rows)
    fingerprint_col = format_fingerprint(Winnowing().fingerprint("text"))
    pairs = set(
        collect_tuples(docs_df.select(coalesce("text", lit("")), fingerprint_col))
    )
    assert (
        len(pairs) == len(dict(pairs)) == len({fp for _, fp in pairs})
        and ("", "") in pairs
    )
    ids_df = Winnowing().fingerprint_documents(docs_df).select("doc_id")
    assert_same_rows(ids_df, [(row["doc_id"],) for row in rows])
    assert fingerprints(spark, Winnowing(), []) == []
