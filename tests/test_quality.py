"""Tests for properties of the data quality jobs that result comparisons do not cover."""

import re

from hopstrata.feed import DATE_COLUMN, FEED_FIELDS, RETAINED_FIELDS
from hopstrata.quality.cleaning import clean_fields
from hopstrata.quality.monitors import daily_volumes
from hopstrata.quality.profile import profile_fields
from hopstrata.quality.validation import ValidatedRecords
from hopstrata.sources.tables import SNAPSHOTS
from hopstrata.storage.workspace import checkpoint
from tests.support import (
    assert_same_rows,
    day,
    physical_plan,
    make_snapshots_df,
    collect_tuples,
)

VALID_RECORD = {
    "id": "a",
    "name": "b",
    "brewery_type": "nano",
    "country": "c",
    "city": "d",
}


def test_profile_aggregates_one_field_per_task_before_shuffle(
    spark, odd_dir, as_if_large
):
    plan = physical_plan(profile_fields(SNAPSHOTS.read(spark, odd_dir)))
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert scans == [f"{DATE_COLUMN}:date,{name}:string" for name in FEED_FIELDS]
    assert len(re.findall(r"Exchange .*\n.*partial_count\(1\)", plan)) == len(
        FEED_FIELDS
    )


def test_profile_distinguishes_null_blank_and_duplicate_values(spark, any_size):
    # Synthetic values: numbers with and without a leading zero, blanks and two Unicode forms.
    phones = [None, "", "  ", "\t", "0", "007", "007", "07\n", "\u00e9", "e\u0301"]
    df = make_snapshots_df(
        spark,
        [*({"id": "a", "phone": phone} for phone in phones), {DATE_COLUMN: day(2)}],
    )
    expected = [
        (day(1), "id", 10, 0, 0, 1, 0, 1),
        (day(1), "phone", 10, 1, 2, 8, 2, 3),
        (day(2), "id", 1, 1, 0, 0, 0, None),
        (day(2), "phone", 1, 1, 0, 0, 0, None),
    ]
    assert_same_rows(profile_fields(df, ("id", "phone")), expected)
    assert profile_fields(make_snapshots_df(spark, []), ("id", "phone")).isEmpty()


def test_cleaning_is_idempotent(spark, odd_dir):
    cleaned_df = checkpoint(
        clean_fields(SNAPSHOTS.read(spark, odd_dir).select(*RETAINED_FIELDS))
    )
    assert_same_rows(clean_fields(cleaned_df), cleaned_df)


def test_every_row_either_passes_or_is_quarantined_unchanged(spark, lake, odd_dir):
    df = SNAPSHOTS.read(spark, odd_dir)
    records = ValidatedRecords(lake)
    records.load(df)
    passed_df = records.passed.read()
    quarantined_df = records.quarantine.read().drop("broken_rules")
    assert (
        not passed_df.isEmpty()
        and passed_df.join(quarantined_df, "record_no").isEmpty()
    )
    assert_same_rows(passed_df.union(quarantined_df), df)


def test_reloading_corrected_date_clears_its_quarantine(spark, lake):
    records = ValidatedRecords(lake)
    records.load(
        make_snapshots_df(
            spark, [VALID_RECORD | {"state": "North", "state_province": "N"}]
        )
    )
    assert collect_tuples(records.violations().select("rule_name")) == [
        ("state_mismatch",)
    ]
    records.load(
        make_snapshots_df(
            spark, [VALID_RECORD | {"state": "North", "state_province": "North"}]
        )
    )
    assert (records.passed.read().count(), records.quarantine.read().count()) == (1, 0)


def test_daily_volume_at_threshold_is_not_flagged(spark):
    row_counts = {1: 15, 2: 12, 4: 10}
    df = make_snapshots_df(
        spark,
        [
            {DATE_COLUMN: day(n)}
            for n, count in row_counts.items()
            for _ in range(count)
        ],
    )
    assert_same_rows(
        daily_volumes(df),
        [
            (day(1), 15, day(1), None, "ok"),
            (day(2), 12, day(2), 15.0, "ok"),
            (day(3), 0, day(2), 13.5, "missing"),
            (day(4), 10, day(4), 13.5, "short"),
        ],
    )
