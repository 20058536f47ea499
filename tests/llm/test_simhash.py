"""Tests for SimHash near-duplicate grouping against brute force. All texts are synthetic."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from hopstrata.llm import rows as row_helpers
from hopstrata.llm.bk_forest import BkTree, build_tree, find_hamming_edges
from hopstrata.llm.graph import find_connected_components
from hopstrata.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from hopstrata.session import create_local_dataframe
from tests.llm.support import make_documents_df, make_edge_case_documents, generate_text
from tests.support import assert_same_rows, physical_plan, collect_tuples


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_by_hamming_distance(hashes, radius):
    return find_component_roots(
        hashes, (p for p in combinations(hashes, 2) if hamming_distance(*p) <= radius)
    )


def make_clustered_hashes():
    rng, hashes = random.Random(1), [0, -1, -(2**63)]
    while len(hashes) < 700:
        flipped = rng.choice(hashes) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
        )
        hashes.append(
            (rng.choice([flipped] * 9 + [rng.getrandbits(64)]) + 2**63) % 2**64 - 2**63
        )
    return list(set(hashes))


def make_near_duplicates():
    words = generate_text("base", 3000).split()
    variants = (
        " ".join([*words[: 9 * n], "CHANGED", *words[9 * n + n % 4 :]])
        for n in range(40)
    )
    return [{"doc_id": 100 + i, "text": text} for i, text in enumerate(variants)]


def test_bk_tree_radius_search_matches_brute_force():
    hashes = make_clustered_hashes()
    tree = BkTree(list(build_tree(hashes)))
    for query in hashes[:200]:
        assert sorted(tree.within(query, 3)) == sorted(
            h for h in hashes if hamming_distance(h, query) <= 3
        )


@pytest.mark.parametrize(
    ("radius", "shard_size", "broadcast"), [(3, 4096, True), (2, 16, False)]
)
def test_sharding_preserves_connected_components(
    spark, as_if_large, monkeypatch, radius, shard_size, broadcast
):
    monkeypatch.setattr(row_helpers, "MAX_BROADCAST_ROWS", 10**6 * broadcast)
    hashes = make_clustered_hashes()
    fingerprints_df = create_local_dataframe(
        spark, [(h,) for h in hashes], "fingerprint long"
    )
    edges_df = find_hamming_edges(fingerprints_df, radius, shard_size)
    assert ("BroadcastExchange" in physical_plan(edges_df)) == broadcast
    assert find_component_roots(
        hashes, collect_tuples(edges_df)
    ) == cluster_by_hamming_distance(hashes, radius)


def test_connected_components_with_chain_star_and_degenerate_edges(spark):
    chain = random.Random(2).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(500, 600)),
    ]
    edges_df = create_local_dataframe(
        spark, [*edges, *edges[:9], (700, 700), (None, 5)], "a long, b long"
    )
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        find_connected_components(edges_df),
        [pair for pair in expected.items() if pair[0] != pair[1]],
    )


def test_near_duplicate_groups_match_brute_force(spark, any_size):
    rows = make_edge_case_documents() + make_near_duplicates()
    doc_hashes = [(row["doc_id"], reference_simhash(row["text"])) for row in rows]
    roots = cluster_by_hamming_distance({simhash for _, simhash in doc_hashes}, 2)
    assert len(set(roots.values())) < len(roots) - 3

    def min_doc_id_in_group(simhash):
        return min(
            (n for n, h in doc_hashes if roots[h] == roots[simhash] and n is not None),
            default=None,
        )

    expected = [
        (doc_id, f"{simhash:016x}", min_doc_id_in_group(simhash))
        for doc_id, simhash in doc_hashes
    ]
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, rows)), expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = make_documents_df(
        spark,
        make_edge_case_documents()
        + [{"doc_id": n, "text": "Same  TEXT"} for n in (51, 50, 50)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [-2, 1, 2, 3, 3, 4, 5, 6, 7, 9, 10, None, 50]
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected]
    )
    assert collect_tuples(drop_near_duplicates(make_documents_df(spark, []))) == []
