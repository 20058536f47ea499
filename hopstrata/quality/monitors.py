"""Monitor ingestion for missing or low-volume days and runs with failed pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    explode,
    lead,
    lit,
    min_by,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from hopstrata.feed import DATE_COLUMN
from hopstrata.operators.counts import count_by
from hopstrata.operators.ordering import exact_percentiles
from hopstrata.sources.web_feed import WebFeed


def daily_volumes(
    snapshots: DataFrame, baseline_snapshots: int = 3, min_volume_percent: int = 80
) -> DataFrame:
    """Classify each calendar day in the snapshot history as ``missing``, ``short`` or ``ok``.

    ``baseline`` is the mean row count of the most recent snapshots before that day, and
    ``served_date`` is the date of the latest snapshot available as of that day.
    """
    # There is at most one row per calendar day, so a single window partition is sufficient.
    date_window = Window.partitionBy(lit(0)).orderBy(DATE_COLUMN)
    recent_counts = collect_list("n")
    last_day_served = coalesce(
        date_sub(lead(DATE_COLUMN).over(date_window), 1), col(DATE_COLUMN)
    )
    volumes = count_by(snapshots, [DATE_COLUMN]).select(
        col(DATE_COLUMN).alias("served_date"),
        "n",
        recent_counts.over(date_window.rowsBetween(-baseline_snapshots, -1)).alias(
            "before"
        ),
        recent_counts.over(date_window.rowsBetween(1 - baseline_snapshots, 0)).alias(
            "through"
        ),
        sequence(DATE_COLUMN, last_day_served).alias("days"),
    )
    is_loaded = col("calendar_date") == col("served_date")
    baseline_counts = when(is_loaded, col("before")).otherwise(col("through"))
    baseline_sum = aggregate(
        baseline_counts, lit(0).cast("long"), lambda acc, n: acc + n
    )
    # Use integer arithmetic so that a day exactly at the threshold is never flagged as short.
    is_low_volume = (
        col("n") * size(baseline_counts) * 100 < baseline_sum * min_volume_percent
    )
    return volumes.withColumn("calendar_date", explode("days")).select(
        "calendar_date",
        when(is_loaded, col("n")).otherwise(0).alias("total"),
        "served_date",
        try_divide(baseline_sum, size(baseline_counts)).alias("baseline"),
        when(~is_loaded, "missing")
        .when(is_low_volume, "short")
        .otherwise("ok")
        .alias("verdict"),
    )


def run_health(responses: DataFrame) -> DataFrame:
    """Summarise failed pages, pages recovered by retries and latency for each web feed run."""
    run_keys = [DATE_COLUMN, "run_no"]
    is_success = col("reason").isNull()
    page_stats = (
        WebFeed(responses)
        .checked()
        .groupBy(*run_keys, "page")
        .agg(
            count("*").alias("requests"),
            bool_or(is_success).alias("answered"),
            min_by(is_success, struct("attempt", "response_id")).alias("at_once"),
            F.min("requested_at").alias("first_request"),
            F.max("requested_at").alias("last_request"),
        )
    )
    run_stats = page_stats.groupBy(*run_keys).agg(
        F.sum("requests").alias("requests"),
        count("*").alias("pages"),
        count_if(~col("answered")).alias("lost_pages"),
        count_if(col("answered") & ~col("at_once")).alias("recovered_pages"),
        F.min("first_request").alias("first_request"),
        F.max("last_request").alias("last_request"),
    )
    latencies = exact_percentiles(
        responses, run_keys, "elapsed_ms", {"p50_ms": 50, "p95_ms": 95}
    )
    return run_stats.join(latencies, run_keys, "left").select(
        *run_keys,
        "requests",
        "pages",
        "lost_pages",
        "recovered_pages",
        "p50_ms",
        "p95_ms",
        "first_request",
        "last_request",
    )
