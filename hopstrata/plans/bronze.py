"""Ingest the web feed into the bronze layer as one raw, write-once snapshot per day."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from hopstrata.feed import DATE_COLUMN
from hopstrata.functions.json_text import to_single_line
from hopstrata.operators.listings import top_row_per_group
from hopstrata.plans.lake import SKIPPED, WRITTEN, Lake, Outcome, log_failure
from hopstrata.session import create_local_dataframe
from hopstrata.sources.records import explode_array
from hopstrata.sources.web_feed import HTTP_OK, WebFeed
from hopstrata.storage.records import build_origin
from hopstrata.storage.workspace import checkpoint

# About 60 MB as a hash table. Bodies are shuffled only when more responses must be excluded.
MAX_BROADCAST_RESPONSES = 2_000_000
_RUN_KEYS = [DATE_COLUMN, "run_no"]


def land_feed(
    lake: Lake, responses: DataFrame, dates: Collection[date]
) -> dict[date, Outcome]:
    """Write the missing bronze snapshots for ``dates`` from the feed's response log.

    The feed changes between runs, so a snapshot never mixes them. It uses the day's first run in
    which every page got a valid response, and the first valid response for each page.
    Records are stored raw, each with its page, position in the page and request timestamp.
    """
    outcomes = dict.fromkeys(dates, SKIPPED)
    pending_dates = lake.bronze.pending(dates)
    if not pending_dates:
        return outcomes

    validated = WebFeed(
        responses.filter(col(DATE_COLUMN).isin(pending_dates))
    ).checked()
    validation_results = checkpoint(
        validated.select(*_RUN_KEYS, "page", "response_id", "http_status", "reason")
    )
    pages = _summarize_pages(validation_results)
    runs = _select_best_runs(pages)
    for day in pending_dates:
        error = _run_error(runs.get(day))
        outcomes[day] = log_failure("bronze", day, error) if error else WRITTEN

    complete_dates = [day for day in pending_dates if outcomes[day] is WRITTEN]
    run_keys = [(day, runs[day].run_no) for day in complete_dates]
    # Safe to broadcast: at most one row per calendar day.
    selected_runs = broadcast(
        create_local_dataframe(lake.spark, run_keys, f"{DATE_COLUMN} date, run_no int")
    )

    def filter_ok_responses(df: DataFrame) -> DataFrame:
        is_eligible = col(DATE_COLUMN).isin(complete_dates) & (
            col("http_status") == HTTP_OK
        )
        return df.filter(is_eligible).join(selected_runs, _RUN_KEYS, "left_semi")

    selected_responses = filter_ok_responses(responses)
    if num_excluded := sum(
        runs[day].answers - runs[day].pages for day in complete_dates
    ):
        ok_response_ids = filter_ok_responses(validation_results).select("response_id")
        excluded_ids = ok_response_ids.join(pages, "response_id", "left_anti")
        if num_excluded <= MAX_BROADCAST_RESPONSES:
            excluded_ids = broadcast(excluded_ids)
        selected_responses = selected_responses.join(
            excluded_ids, "response_id", "left_anti"
        )
    origin = build_origin(
        lit("feed"), *map(col, ("page", "element_no", "requested_at"))
    )
    elements = explode_array(selected_responses, "body", checked=True)
    records = elements.select(
        DATE_COLUMN, to_single_line(col("record")).alias("record"), origin
    )
    lake.bronze.write_once(records, complete_dates)
    return outcomes


def _summarize_pages(validation_results: DataFrame) -> DataFrame:
    """Return the first valid ``response_id`` per run and page, or else a failure ``reason``."""
    return validation_results.groupBy(*_RUN_KEYS, "page").agg(
        F.min(when(isnull("reason"), col("response_id"))).alias("response_id"),
        max_by("reason", "response_id").alias("reason"),
        count_if(col("http_status") == HTTP_OK).alias("answers"),
    )


def _select_best_runs(pages: DataFrame) -> dict[date, Row]:
    """Return each date's first complete run, falling back to its first run."""
    failed_page = when(col("response_id").isNull(), struct("page", "reason"))
    runs = pages.groupBy(*_RUN_KEYS).agg(
        count("*").alias("pages"),
        F.sum("answers").alias("answers"),
        count(failed_page).alias("lost_pages"),
        F.min(failed_page).alias("first_lost"),
    )
    flagged_runs = runs.withColumn("incomplete", col("lost_pages") > 0)
    best_runs = top_row_per_group(
        flagged_runs, [DATE_COLUMN], ["incomplete", "run_no"], lowest=True
    )
    return {run[DATE_COLUMN]: run for run in best_runs.collect()}


def _run_error(run: Row | None) -> str | None:
    if run is None:
        return "the feed was not asked for this date"
    if run.incomplete:
        return (
            f"no run is complete; run {run.run_no} lost {run.lost_pages} of {run.pages} pages, "
            f"first page {run.first_lost.page} ({run.first_lost.reason})"
        )
    return None
