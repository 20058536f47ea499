"""Tests for matching, checked against brute force and held-out ground-truth IDs."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from hopstrata.analytics.queries import nearest_brewery
from hopstrata.matching import queries
from hopstrata.matching.duplicates import cluster_linked_listings
from hopstrata.matching.linkage import Linkage
from hopstrata.operators.sql import LATEST_LISTINGS, LOCATED_LISTINGS
from hopstrata.session import create_local_dataframe
from hopstrata.sources.records import parse_csv_records
from hopstrata.sources.tables import CSV_FILES
from tests.brute_force import assert_nearest_neighbours, edit_distance
from tests.support import (
    assert_same_rows,
    data_dir,
    collect_dicts,
    run_sql,
    make_snapshots_df,
    collect_tuples,
)


def test_near_duplicates_match_brute_force(spark, any_dir):
    areas_sql = f"""
        SELECT country, postal_code, list([id, lower(trim(name, ' '))]) FROM {LATEST_LISTINGS}
        WHERE '' NOT IN (country, postal_code, trim(name, ' ')) GROUP BY ALL"""
    expected = [
        (id_a, id_b, country, postal_code, edits)
        for country, postal_code, listings in collect_tuples(
            run_sql(any_dir, areas_sql)
        )
        for (id_a, name_a), (id_b, name_b) in combinations(sorted(listings), 2)
        if (edits := edit_distance(name_a, name_b, 2)) <= 2
    ]
    assert expected
    assert_same_rows(queries.near_duplicate_listings(spark, any_dir), expected)


def test_nearest_brewery_matches_brute_force(spark, any_dir):
    points = dict(
        collect_tuples(
            run_sql(any_dir, f"SELECT id, [lon, lat] FROM {LOCATED_LISTINGS}")
        )
    )
    assert_nearest_neighbours(
        collect_tuples(nearest_brewery(spark, any_dir)), points, 50
    )


def test_clustering_is_transitive_across_phones_and_addresses(spark):
    # Synthetic listings: each shares its phone with one neighbour and its address with the other.
    chain = [
        {"id": f"{i:02}", "phone": f"555010{i // 2}", "address_1": str((i + 1) // 2)}
        | {"name": "a", "city": "b"}
        for i in range(60)
    ]
    concat_collisions = [
        {"id": "x", "name": "ab", "address_1": "c", "city": "d"},
        {"id": "y", "name": "a", "address_1": "bc", "city": "d"},
    ]
    expected = [(row["id"], "00", 60) for row in chain] + [("x", "x", 1), ("y", "y", 1)]
    assert_same_rows(
        cluster_linked_listings(make_snapshots_df(spark, chain + concat_collisions)),
        expected,
    )


def test_linkage_matches_all_pairs_comparison(spark, any_size):
    # Synthetic records in which each field is one of a few codes, or 0 for a missing value.
    rng = np.random.default_rng(6)
    listings = rng.integers(0, 9, (60, 4))
    rows = np.where(
        rng.random((40, 4)) < 0.2, rng.integers(0, 12, (40, 4)), listings[:40]
    )
    rows = np.vstack([rows, [0, 0, 0, 0], [20, 20, 20, 20]])

    def make_records_df(codes):
        values = [
            (
                0,
                i,
                f"{i:02}",
                *(f"{code}.000001" if code else None for code in (*row, row[3])),
            )
            for i, row in enumerate(codes)
        ]
        fields_ddl = (
            "id string, name string, address_1 string, phone string, longitude string"
        )
        return create_local_dataframe(
            spark, values, f"file_id long, row_no int, {fields_ddl}, latitude string"
        )

    linkage = Linkage(make_records_df(rows), make_records_df(listings))
    compared = ((rows[:, None] > 0) & (listings > 0)).astype(int)
    agreeing = compared * (rows[:, None] == listings)
    masks = [(bits @ [1, 2, 4, 8]).ravel().tolist() for bits in (compared, agreeing)]
    assert linkage.pairs == Counter(zip(*masks, strict=True))

    weights = np.where(
        agreeing.any(axis=2), linkage.model.weigh(compared, agreeing), -np.inf
    )
    matches = collect_dicts(linkage.best_matches())
    assert len(matches) == len(rows)
    for match in matches:
        scores = weights[match["row_no"]]
        if np.isinf(scores.max()):
            assert (match["matched_id"], match["candidates"], match["is_match"]) == (
                None,
                0,
                False,
            )
        else:
            best_indices = np.flatnonzero(
                np.isclose(scores, scores.max(), rtol=0, atol=1e-9)
            )
            assert (match["matched_id"], match["candidates"]) == (
                f"{best_indices[0]:02}",
                len(best_indices),
            )
            assert match["match_weight"] == pytest.approx(scores.max())


def test_linkage_precision_and_recall_on_labelled_csv_rows(spark):
    input_dir = data_dir("sf0.01")
    known_ids = {
        id_
        for (id_,) in collect_tuples(
            run_sql(input_dir, f"SELECT id FROM {LATEST_LISTINGS}")
        )
    }
    labels_df = (
        parse_csv_records(CSV_FILES.read(spark, input_dir))
        .select("file_id", "row_no", "id")
        .dropna()
    )
    matches_df = queries.learned_listing_linkage(spark, input_dir)
    scored = collect_dicts(matches_df.join(labels_df, ["file_id", "row_no"]))
    linked = [row for row in scored if row["is_match"]]
    true_positives = sum(row["matched_id"] == row["id"] for row in linked)
    assert true_positives >= 0.9 * len(linked)
    assert true_positives >= 0.9 * sum(row["id"] in known_ids for row in scored) > 0


def test_learned_weights_are_discriminative_for_every_field(spark):
    for field in collect_dicts(
        queries.linkage_field_weights(spark, data_dir("sf0.01"))
    ):
        assert field["agree_if_match"] > 0.7 and field["agree_by_chance"] < 0.01
        assert field["agreement_weight"] > 0 > field["disagreement_weight"]


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicate_listings, queries.learned_listing_linkage, nearest_brewery],
)
def test_empty_input_returns_no_matches(spark, empty_dir, query):
    assert collect_tuples(query(spark, empty_dir)) == []
