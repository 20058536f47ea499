"""Tests for the ML models, evaluated on held-out listings."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import collect_list, count

from hopstrata.feed import BREWERY_TYPES, DATE_COLUMN
from hopstrata.learning import queries
from hopstrata.learning.classifier import fit_predict_probabilities
from hopstrata.learning.listings import (
    DEFAULT_RISK,
    count_imputed_types,
    predict_delisting_risk,
    predict_types,
)
from hopstrata.learning.states import infer_states
from hopstrata.operators.sql import LATEST_LISTINGS, LOCATED_LISTINGS
from tests.brute_force import to_unit_vectors
from tests.support import (
    assert_same_rows,
    data_dir,
    day,
    collect_dicts,
    run_sql,
    make_snapshots_df,
    collect_tuples,
)


def split(predictions_df):
    rows = collect_dicts(predictions_df)
    return (
        [row for row in rows if row["usage"] == usage] for usage in ("train", "test")
    )


def test_type_accuracy_beats_majority_class_baseline(spark):
    train, test = split(queries.predict_brewery_type(spark, data_dir("sf0.01")))
    ((majority_class, _),) = Counter(row["brewery_type"] for row in train).most_common(
        1
    )
    accuracy = np.mean([row["predicted_type"] == row["brewery_type"] for row in test])
    assert (
        accuracy
        >= np.mean([row["brewery_type"] == majority_class for row in test]) + 0.1
    )


def test_rare_token_can_determine_prediction(spark):
    train_df = spark.range(5000).selectExpr(
        "'train' AS usage",
        "id < 10 OR id % 9 = 0 AS gone",
        "array(if(id < 10, 'rare', 'usual')) AS tokens",
    )
    scored_df = fit_predict_probabilities(train_df, "gone").selectExpr(
        "tokens[0]", "probabilities[true] > 0.5"
    )
    assert_same_rows(scored_df.distinct(), [("rare", True), ("usual", False)])


def test_completed_report_preserves_observed_types_and_row_totals(spark, any_dir):
    rows = collect_dicts(queries.completed_type_report(spark, any_dir))
    source_rows = collect_tuples(
        run_sql(any_dir, "SELECT ingestion_date, brewery_type FROM brewery_snapshots")
    )
    observed = Counter(source_rows)
    totals = Counter(date for date, _ in source_rows)
    expected = [
        (date, label, observed[date, label])
        for date in totals
        for label in BREWERY_TYPES
    ]
    assert_same_rows(
        [(r[DATE_COLUMN], r["brewery_type"], r["observed_n"]) for r in rows], expected
    )
    assert {
        date: sum(r["n"] for r in rows if r[DATE_COLUMN] == date) for date in totals
    } == totals
    for row in rows:
        assert row["n"] == row["observed_n"] + row["predicted_n"]
        assert row["pct"] == pytest.approx(row["n"] / totals[row[DATE_COLUMN]] * 100)


def test_imputed_rows_span_multiple_types(spark):
    report_df = queries.completed_type_report(spark, data_dir("sf0.1")).filter(
        "predicted_n > 0"
    )
    daily_counts = [
        n
        for _, n in collect_tuples(
            report_df.groupBy(DATE_COLUMN).agg(collect_list("predicted_n"))
        )
    ]
    large_groups = [counts for counts in daily_counts if sum(counts) >= 150]
    assert large_groups and all(
        len(counts) >= 3 and max(counts) <= 0.8 * sum(counts) for counts in large_groups
    )


def test_no_imputation_without_training_data(spark):
    report_df = count_imputed_types(
        make_snapshots_df(spark, [{"brewery_type": "nano"}, {"id": "a"}])
    )
    assert_same_rows(report_df.filter("n > 0"), [(day(1), "nano", 1, 0, 1, 50.0)])


def test_delisting_risk_meets_auc_threshold_and_is_calibrated(spark):
    _, test = split(queries.predict_delisting(spark, data_dir("sf0.1")))
    risk, is_delisted = (
        np.array([row[name] for row in test]) for name in ("risk", "delisted")
    )
    roc_auc = (np.sign(risk[is_delisted][:, None] - risk[~is_delisted]).mean() + 1) / 2
    assert roc_auc >= 0.65
    assert risk.mean() == pytest.approx(is_delisted.mean(), abs=0.03)


def test_state_inference_meets_accuracy_threshold(spark):
    _, test = split(queries.infer_missing_state(spark, data_dir("sf0.01")))
    assert np.mean([row["predicted_state"] == row["state"] for row in test]) >= 0.9


@pytest.mark.parametrize(
    ("query", "label"),
    [
        (queries.predict_brewery_type, "brewery_type"),
        (queries.infer_missing_state, "state"),
    ],
)
def test_edge_case_listings_get_labels_seen_in_training(
    spark, odd_dir, any_size, query, label
):
    rows = collect_tuples(query(spark, odd_dir))
    listings = collect_tuples(
        run_sql(odd_dir, f"SELECT id, {label} FROM {LATEST_LISTINGS}")
    )
    assert_same_rows([(row[0], row[2]) for row in rows], listings)
    assert {row[3] for row in rows} <= {row[2] for row in rows if row[1] == "train"}


def test_held_out_labels_do_not_leak_into_training(spark):
    held_out = [{"id": f"{i}0", "brewery_type": "nano", "state": "A"} for i in range(5)]
    rows = [*held_out, {"id": "1f"}]
    assert {
        row[3:] for row in collect_tuples(predict_types(make_snapshots_df(spark, rows)))
    } == {(None, None)}
    assert {
        row[3] for row in collect_tuples(infer_states(make_snapshots_df(spark, rows)))
    } == {None}
    assert {
        row[3]
        for row in collect_tuples(
            predict_delisting_risk(make_snapshots_df(spark, held_out))
        )
    } == {DEFAULT_RISK}

    rows.append(
        {"id": "2f", "brewery_type": "large", "state": "B", "country": "elsewhere"}
    )
    assert {
        row[3:] for row in collect_tuples(predict_types(make_snapshots_df(spark, rows)))
    } == {("large", 1.0)}
    assert {
        row[3] for row in collect_tuples(infer_states(make_snapshots_df(spark, rows)))
    } == {"B"}


def test_delisting_label_compares_first_and_last_snapshots(spark):
    # After an Observation runs, a model that references the session cannot be serialized to executors.
    spark.range(1).observe(Observation(), count("*")).collect()
    ids_by_day = {1: ["a0", "bf", "cf", None], 2: ["a0", "df"], 3: ["bf", "df", None]}
    rows = [
        {DATE_COLUMN: day(day_no), "id": listing_id}
        for day_no, ids in ids_by_day.items()
        for listing_id in ids
    ]
    actual = collect_tuples(predict_delisting_risk(make_snapshots_df(spark, rows)))
    expected = [("a0", "test", True), ("bf", "train", False), ("cf", "train", True)]
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(0 <= row[3] <= 1 for row in actual)


def test_territories_are_compact_converged_kmeans_clusters(spark, any_dir):
    positions = dict(
        collect_tuples(
            run_sql(any_dir, f"SELECT id, [lon, lat] FROM {LOCATED_LISTINGS}")
        )
    )
    rows = collect_tuples(queries.brewery_territories(spark, any_dir))
    assert sorted(row[0] for row in rows) == sorted(positions)
    points = to_unit_vectors([positions[row[0]] for row in rows])
    labels = np.array([row[1] for row in rows])
    assigned_centroids = np.array([row[2:] for row in rows])
    distances = np.linalg.norm(points - assigned_centroids, axis=1)

    assert set(labels) <= set(range(20))
    for label in set(labels):
        (centroid,) = np.unique(assigned_centroids[labels == label], axis=0)
        assert np.linalg.norm(points[labels == label].mean(axis=0) - centroid) <= 0.001
        assert (np.linalg.norm(points - centroid, axis=1) >= distances - 1e-6).all()
    assert (distances**2).sum() <= 0.01 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_brewery_type,
        queries.completed_type_report,
        queries.predict_delisting,
        queries.infer_missing_state,
        queries.brewery_territories,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty_dir, query):
    assert collect_tuples(query(spark, empty_dir)) == []
