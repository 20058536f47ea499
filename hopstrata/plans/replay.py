"""Replay logged feed runs through the daily job and record each run's effect on a lake."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hopstrata.feed import DATE_COLUMN
from hopstrata.operators.counts import count_by, sum_counts
from hopstrata.plans.gold import read_report
from hopstrata.plans.lake import Lake
from hopstrata.plans.refresh import refresh
from hopstrata.plans.reports import BY_TYPE
from hopstrata.session import create_local_dataframe

_LEDGER_SCHEMA = (
    f"{DATE_COLUMN} date, run_no int, bronze string, silver string, gold string, "
    "bronze_records long, gold_total long"
)


def replay_runs(lake: Lake, responses: DataFrame) -> DataFrame:
    """Refresh the lake once per logged run and return each run's statuses and stored totals.

    Dates are independent, so runs with the same run number are refreshed in one batch.
    """
    ledger_rows = []
    for run_no in sorted(
        number for (number,) in responses.select("run_no").distinct().collect()
    ):
        results = refresh(
            lake.spark,
            lake.folder,
            responses.filter(col("run_no") == run_no),
            silver_partitions=lake.silver_partitions,
        )
        bronze_dates = set(results) & set(lake.bronze.finished_dates())
        gold_dates = set(results) & set(lake.gold(BY_TYPE).finished_dates())
        bronze_counts = _collect_daily_totals(
            count_by(lake.bronze.read(bronze_dates), [DATE_COLUMN]), bronze_dates
        )
        gold_totals = _collect_daily_totals(
            sum_counts(read_report(lake, BY_TYPE, gold_dates), [DATE_COLUMN]),
            gold_dates,
        )
        for day, result in results.items():
            statuses = result.statuses.values()
            ledger_rows.append(
                (day, run_no, *statuses, bronze_counts.get(day), gold_totals.get(day))
            )
    return create_local_dataframe(lake.spark, ledger_rows, _LEDGER_SCHEMA)


def _collect_daily_totals(
    counts: DataFrame, stored_dates: Collection[date]
) -> dict[date, int]:
    """Collect the count for each stored date, defaulting to 0 for empty snapshots."""
    return dict.fromkeys(stored_dates, 0) | dict(counts.collect())
