"""Tests for nearest neighbour search, with recall measured against brute force."""

import numpy as np
import pytest

from hopstrata.llm.multi_index import CODE_BITS, MultiIndex, encode, learn_rotation
from hopstrata.llm.neighbours import HashIndex
from hopstrata.llm.queries import nearest_embeddings
from hopstrata.llm.tables import EMBEDDINGS
from hopstrata.session import create_local_dataframe
from tests.llm.support import load_sample_rows, with_clashing_columns
from tests.support import assert_same_rows, data_dir, collect_tuples


def table(spark, rows):
    return with_clashing_columns(create_local_dataframe(spark, rows, EMBEDDINGS.schema))


def compute_recall(result_df, vectors):
    """Validate ranks and scores, then return recall@20.

    IDs are row indices into `vectors`, and every 20th vector is a query.
    """
    rows = sorted(collect_tuples(result_df))
    true_positives = 0
    assert [row[:2] for row in rows] == [
        (q, r) for q in range(0, len(vectors), 20) for r in range(1, 21)
    ]
    for query_rows in np.array(rows).reshape(-1, 20, 4):
        query_id = int(query_rows[0, 0])
        neighbour_ids = query_rows[:, 2].astype(int)
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        assert (
            query_rows[:, 3] == pytest.approx(scores[neighbour_ids], rel=1e-12)
            and (np.diff(query_rows[:, 3]) <= 0).all()
        )
        true_positives += len(set(neighbour_ids) & set(np.argsort(-scores)[:20]))
    return true_positives / len(rows)


@pytest.mark.parametrize("radius", [0, 11, 12, 25, 47, 60, CODE_BITS])
def test_multi_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    vectors = rng.normal(size=16) + rng.normal(size=(2000, 16)) * rng.uniform(
        0, 3, (2000, 1)
    )
    codes = encode(vectors, learn_rotation(vectors))
    index = MultiIndex(codes)
    for code in codes[:30]:
        expected = np.flatnonzero(np.bitwise_count(codes ^ code).sum(axis=1) <= radius)
        assert sorted(np.concatenate(list(index.within(code, lambda: radius)))) == list(
            expected
        )


def test_recall_on_sample_data(spark):
    rows = sorted(load_sample_rows(EMBEDDINGS, "sf0.1"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert compute_recall(nearest_embeddings(spark, data_dir("sf0.1")), vectors) >= 0.95


@pytest.mark.parametrize("shape", ["clustered", "uneven norms", "off centre", "wide"])
def test_recall_across_distributions_with_multiple_blocks(spark, shape):
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(3000, 24))
    vectors = {
        "clustered": rng.normal(size=(9, 24))[rng.integers(9, size=3000)] + 0.3 * noise,
        "uneven norms": noise * rng.lognormal(size=(3000, 1)),
        "off centre": noise + 3,
        "wide": noise @ rng.normal(size=(24, 300)),
    }[shape]
    df = table(spark, enumerate(vectors.tolist())).coalesce(1)
    result_df = HashIndex.build(df, 500).search(
        df.filter("vec_id % 20 = 0"), block_bytes=150_000
    )
    assert compute_recall(result_df, vectors) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    valid_rows = [(1, [1, 0]), (4, [2, 5]), (2, [2]), (3, [-1, 0]), (3, [-1, 0])]
    df = table(spark, [*valid_rows, (None, [1, 1]), *enumerate(invalid_vectors, 10)])
    expected = [(1, 1, 2, 2.0), (1, 2, 4, 2.0), (1, 3, 3, -1.0), (1, 4, 3, -1.0)]
    expected += [(3, 1, 1, -1.0), (3, 2, 2, -2.0), (3, 3, 4, -2.0)]
    assert_same_rows(
        HashIndex.build(df).search(df.filter("vec_id NOT IN (2, 4)")), expected
    )


def test_duplicate_vectors_are_ranked_by_id(spark):
    df = table(spark, [(vec_id, [0.1, 0.7, 0.3] * 7) for vec_id in range(500, 0, -1)])
    result_df = HashIndex.build(df).search(df.filter("vec_id = 2"), neighbours=3)
    assert_same_rows(result_df.select("rank", "vec_id"), [(1, 1), (2, 3), (3, 4)])


def test_empty_index_or_query_set_returns_no_rows(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, [1.0])])
    assert (
        collect_tuples(HashIndex.build(empty_df).search(single_row_df))
        == collect_tuples(HashIndex.build(single_row_df).search(empty_df))
        == []
    )
