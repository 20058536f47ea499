"""Recover a lake after a crash from its stored data, without calling the feed."""

from collections.abc import Mapping
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from hopstrata.feed import DATE_COLUMN
from hopstrata.plans.gold import backfill_reports, read_report
from hopstrata.plans.lake import Lake, Status
from hopstrata.plans.reports import BY_TYPE
from hopstrata.plans.silver import silver_from_bronze
from hopstrata.session import create_local_dataframe


class Recovery(StrEnum):
    """Recovery outcome for one silver date partition."""

    KEPT = "kept"
    REBUILT = "rebuilt"
    BUILT = "built"
    FAILED = "failed"


def resume(lake: Lake) -> dict[date, Recovery]:
    """Backfill missing silver and gold for completed bronze dates, skipping completed work."""
    interrupted_dates = lake.silver.unfinished_dates()
    outcomes = silver_from_bronze(lake, lake.bronze.finished_dates())
    backfill_reports(lake)

    def classify_recovery(day: date, status: Status) -> Recovery:
        if status is Status.WRITTEN:
            return Recovery.REBUILT if day in interrupted_dates else Recovery.BUILT
        return Recovery.KEPT if status is Status.SKIPPED else Recovery.FAILED

    return {
        day: classify_recovery(day, outcome.status) for day, outcome in outcomes.items()
    }


def audit(lake: Lake, recovery_by_date: Mapping[date, Recovery]) -> DataFrame:
    """Return each date's ``outcome`` with its silver row and distinct ID counts and gold total."""
    outcome_rows = [(day, outcome.value) for day, outcome in recovery_by_date.items()]
    silver_counts = (
        lake.silver.read()
        .groupBy(DATE_COLUMN)
        .agg(count("*").alias("silver_rows"), count_distinct("id").alias("silver_ids"))
    )
    gold_totals = (
        read_report(lake, BY_TYPE)
        .groupBy(DATE_COLUMN)
        .agg(F.sum("n").alias("gold_total"))
    )
    outcomes = create_local_dataframe(
        lake.spark, outcome_rows, f"{DATE_COLUMN} date, outcome string"
    )
    return outcomes.join(silver_counts, DATE_COLUMN, "left").join(
        gold_totals, DATE_COLUMN, "left"
    )
