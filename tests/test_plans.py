"""Tests for the physical plan properties that let jobs scale to large tables."""

import re

import pytest

from hopstrata.analytics import queries as analytics
from hopstrata.feed import DATE_COLUMN
from hopstrata.history import queries as history
from hopstrata.matching import queries as matching
from hopstrata.operators.conform import conform_feed
from hopstrata.operators.counts import count_by
from hopstrata.plans.reports import STANDARD_REPORTS
from hopstrata.quality import queries as quality
from hopstrata.sources.records import parse_valid_lines
from hopstrata.sources.tables import LINES, RESPONSES, SNAPSHOTS
from hopstrata.sources.web_feed import WebFeed
from tests.support import physical_plan, capture_plans

pytestmark = pytest.mark.usefixtures("as_if_large")

UNSCALABLE_PLAN_PATTERN = re.compile(
    "SinglePartition|CartesianProduct|NestedLoopJoin|EvalPython"
)


@pytest.mark.parametrize("report", STANDARD_REPORTS, ids=lambda report: report.name)
def test_report_prunes_columns_and_aggregates_before_shuffle(spark, odd_dir, report):
    counts_df = count_by(
        conform_feed(SNAPSHOTS.read(spark, odd_dir)), [DATE_COLUMN, *report.keys]
    )
    plan = physical_plan(report.from_counts(counts_df))
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert {name for scan in scans for name in re.findall(r"(\w+):", scan)} == {
        DATE_COLUMN,
        *report.keys,
    }
    assert "partial_count" in plan
    assert not UNSCALABLE_PLAN_PATTERN.search(plan)


def test_page_scan_avoids_shuffle_and_pushes_down_status_filter(spark, odd_dir):
    plan = physical_plan(WebFeed(RESPONSES.read(spark, odd_dir)).table())
    assert "Exchange" not in plan and not UNSCALABLE_PLAN_PATTERN.search(plan)
    assert "EqualTo(http_status,200)" in plan


def test_line_is_parsed_once_for_multiple_fields(spark, odd_dir):
    lines_df = parse_valid_lines(LINES.read(spark, odd_dir), ("name", "city")).filter(
        "city > name"
    )
    assert physical_plan(lines_df).count("from_json(ArrayType(MapType") == 1


@pytest.mark.parametrize(
    "query",
    [
        analytics.location_rollup,
        analytics.type_mix_by_state,
        analytics.top_cities_per_state,
        analytics.nearest_brewery,
        history.snapshot_changes,
        history.lines_as_of_snapshot,
        matching.near_duplicate_listings,
        matching.match_csv_listings,
        quality.coordinate_outliers,
        quality.redundant_field_pairs,
    ],
)
def test_query_plans_have_no_unscalable_operators(spark, odd_dir, query):
    with capture_plans() as plans:
        plans.append(physical_plan(query(spark, odd_dir)))
    assert not [
        match[0] for plan in plans if (match := UNSCALABLE_PLAN_PATTERN.search(plan))
    ]
