"""Tests that sketch and sample estimates stay within their stated error bounds."""

import math

import numpy as np
import pytest

from hopstrata.analytics import queries
from hopstrata.analytics.estimates import ListingSketches, find_frequent_values
from hopstrata.operators.conform import with_ingestion_date
from hopstrata.operators.sql import COORDINATES, COUNT_BY_TYPE, SILVER, VALID_POSITION
from tests.support import assert_same_rows, day, run_sql, collect_tuples


def test_approx_distinct_counts_are_within_tolerance(spark, any_dir):
    exact_sql = f"""
        SELECT ingestion_date, country, count(*), count(DISTINCT id),
               (SELECT count(DISTINCT id) FROM {SILVER} earlier
                WHERE earlier.country IS NOT DISTINCT FROM s.country
                  AND earlier.ingestion_date <= s.ingestion_date)
        FROM {SILVER} s WHERE id IS NOT NULL GROUP BY 1, 2"""
    expected = {row[:3]: row[3:] for row in collect_tuples(run_sql(any_dir, exact_sql))}
    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(queries.approx_distinct_breweries(spark, any_dir))
    }
    assert actual == {
        key: pytest.approx(counts, rel=0.05, abs=2) for key, counts in expected.items()
    }


def test_sketches_merge_across_loads_ignoring_duplicates_and_order(spark, tmp_path):
    def make_ids_df(start, end, day_of_month):
        df = spark.range(start, end, numPartitions=1)
        return with_ingestion_date(
            df.selectExpr("string(id) AS id", "'a' AS country"), day(day_of_month)
        )

    baseline = ListingSketches(spark, tmp_path / "a")
    duplicated = ListingSketches(spark, tmp_path / "b")
    for batch_df in (make_ids_df(0, 60_000, 1), make_ids_df(40_000, 100_000, 2)):
        baseline.load(batch_df)
        duplicated.load(batch_df.union(batch_df).repartition(5))
    assert_same_rows(
        baseline.estimates().drop("row_count"), duplicated.estimates().drop("row_count")
    )
    assert max(collect_tuples(baseline.estimates()))[3:] == pytest.approx(
        (60_000, 100_000), rel=0.05
    )


def assert_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {value for value, n in exact_counts.items() if n >= total * 0.002} <= {
        row[0] for row in actual
    }
    for value, estimate, field_total in actual:
        assert field_total == total
        assert exact_counts[value] >= total * 0.001
        assert abs(estimate - exact_counts[value]) <= total * 0.001


def test_frequent_values(spark, any_dir):
    actual = collect_tuples(queries.approx_frequent_values(spark, any_dir))
    for field in ("name", "phone", "website_url", "city"):
        exact_sql = f"SELECT {field}, count(*) FROM brewery_snapshots WHERE {field} NOTNULL GROUP BY 1"
        exact_counts = dict(collect_tuples(run_sql(any_dir, exact_sql)))
        assert_heavy_hitters(
            [row[1:] for row in actual if row[0] == field], exact_counts
        )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "if(id % 500 = 0, '', if(id % 2000 = 1, 'rare', string(id))) AS name"
    df = spark.range(200_000).selectExpr(name_expr)
    actual = collect_tuples(find_frequent_values(df, ("name",)).drop("field"))
    assert_heavy_hitters(actual, dict(collect_tuples(df.groupBy("name").count())))


def test_state_extents(spark, any_dir):
    exact_sql = f"""
        SELECT country, state, unnest(['longitude', 'latitude']), unnest([list(lon), list(lat)])
        FROM (SELECT *, {COORDINATES} FROM {SILVER} WHERE {VALID_POSITION}) GROUP BY 1, 2"""
    expected = {
        row[:3]: np.array(row[3]) for row in collect_tuples(run_sql(any_dir, exact_sql))
    }
    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(queries.approx_state_extents(spark, any_dir))
    }
    assert actual.keys() == expected.keys()
    for key, (n, *estimates) in actual.items():
        values = expected[key]
        assert n == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
            assert values.min() <= estimate <= values.max()
            assert (values < estimate).sum() <= (quantile + 0.01) * n + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * n - 1


def test_sampled_report_is_deterministic_and_within_tolerance(spark, any_dir):
    sampled = collect_tuples(queries.sampled_type_report(spark, any_dir))
    assert_same_rows(queries.sampled_type_report(spark, any_dir), sampled)
    actual = {row[:2]: row[2:] for row in sampled}
    for date, brewery_type, n in collect_tuples(run_sql(any_dir, COUNT_BY_TYPE)):
        sample_n, estimate, _ = actual.get((date, brewery_type), (0, 0, 0))
        assert sample_n <= n and estimate == sample_n * 10
        assert abs(estimate - n) <= 50 + 15 * math.sqrt(n)
    for date in {row[0] for row in sampled}:
        assert sum(row[4] for row in sampled if row[0] == date) == pytest.approx(100)


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_distinct_breweries,
        queries.approx_frequent_values,
        queries.approx_state_extents,
        queries.sampled_type_report,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, query):
    assert collect_tuples(query(spark, empty_dir)) == []
