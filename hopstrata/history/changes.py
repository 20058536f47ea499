"""Derive changes from the daily full snapshots.

Every window here runs over ``daily_listings``, which has at most one row per id and snapshot,
even if the feed contains duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    lag,
    lead,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_element_at,
    when,
)

from hopstrata.feed import DATE_COLUMN, STATE_KEYS
from hopstrata.operators.calendar import snapshot_dates, with_calendar
from hopstrata.operators.conform import conform_location
from hopstrata.operators.counts import count_by, percent, sum_where, with_share
from hopstrata.operators.listings import VALUE_FIELDS, changed_fields, daily_listings
from hopstrata.storage.workspace import checkpoint


def pair_consecutive_snapshots(
    snapshots: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return each id's ``fields`` as ``old`` and ``new`` structs, per snapshot after the first.

    ``old`` is null if the id is missing from the previous snapshot, and ``new`` is null if it is
    missing from the current one.
    """
    listings = with_calendar(
        daily_listings(snapshots, fields), snapshot_dates(snapshots)
    )
    id_window = Window.partitionBy("id").orderBy(DATE_COLUMN)
    values = struct(*fields)
    was_listed = lag(DATE_COLUMN).over(id_window) == col("previous_date")
    stays_listed = lead(DATE_COLUMN).over(id_window).eqNullSafe(col("next_date"))
    transitions = listings.select(
        "id",
        when(col("previous_date").isNotNull(), col(DATE_COLUMN)).alias("seen_on"),
        when(~stays_listed, col("next_date")).alias("gone_on"),
        when(was_listed, lag(values).over(id_window)).alias("before"),
        values.alias("now"),
    )
    stack_expr = f"stack(2, seen_on, before, now, gone_on, now, NULL) AS ({DATE_COLUMN}, old, new)"
    return transitions.selectExpr("id", stack_expr).filter(col(DATE_COLUMN).isNotNull())


def build_change_feed(snapshots: DataFrame) -> DataFrame:
    """Return the listings added, removed or changed in each snapshot, with the changed fields."""
    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    diff_fields = when(
        change_kind == "changed", changed_fields("old", "new")
    ).otherwise(array())
    changes = pair_consecutive_snapshots(snapshots, VALUE_FIELDS).filter(
        ~old.eqNullSafe(new)
    )
    return changes.select(
        DATE_COLUMN,
        "id",
        change_kind.alias("change_kind"),
        diff_fields.alias("changed_fields"),
    )


def compute_state_turnover(snapshots: DataFrame) -> DataFrame:
    """Break down growth by state: closing = opening + added - removed + moved_in - moved_out."""
    transitions = count_by(
        pair_consecutive_snapshots(conform_location(snapshots), STATE_KEYS),
        [DATE_COLUMN, "old", "new"],
    )
    # Emit two rows per transition: one for the source state and one for the destination state.
    flows = transitions.selectExpr(
        DATE_COLUMN,
        "n",
        "stack(2, true, old, new, false, new, old) AS (leaves, here, there)",
    ).filter(col("here").isNotNull())
    is_source = col("leaves")
    is_unmatched = col("there").isNull()
    has_moved = col("there") != col("here")
    return (
        flows.groupBy(DATE_COLUMN, "here.country", "here.state")
        .agg(
            sum_where(is_source).alias("opening"),
            sum_where(~is_source & is_unmatched).alias("added"),
            sum_where(is_source & is_unmatched).alias("removed"),
            sum_where(~is_source & has_moved).alias("moved_in"),
            sum_where(is_source & has_moved).alias("moved_out"),
            sum_where(~is_source).alias("closing"),
        )
        .withColumn("growth_pct", percent(col("closing") - col("opening"), "opening"))
    )


def count_type_transitions(snapshots: DataFrame) -> DataFrame:
    """Count the occurrences and distinct listings for each change from one type to another."""
    id_window = Window.partitionBy("id").orderBy(DATE_COLUMN)
    type_pairs = daily_listings(snapshots, ["brewery_type"]).select(
        "id",
        lag(DATE_COLUMN).over(id_window).isNotNull().alias("seen_before"),
        lag("brewery_type").over(id_window).alias("from_type"),
        col("brewery_type").alias("to_type"),
    )
    transitions = (
        type_pairs.filter(
            col("seen_before") & ~col("from_type").eqNullSafe(col("to_type"))
        )
        .groupBy("from_type", "to_type")
        .agg(count("*").alias("n"), count_distinct("id").alias("ids"))
    )
    return with_share(checkpoint(transitions), ["from_type"])


def compute_cohort_retention(snapshots: DataFrame) -> DataFrame:
    """Group listings into cohorts by first-seen date and count those retained in each snapshot.

    ``listed`` includes listings that reappeared after a gap; ``unbroken`` does not.
    """
    dates = snapshot_dates(snapshots)
    daily_ids = (
        snapshots.filter(col("id").isNotNull()).select("id", DATE_COLUMN).distinct()
    )
    id_window = Window.partitionBy("id").orderBy(DATE_COLUMN)
    cohort_age = col("snapshot_no") - first("snapshot_no").over(id_window)
    counts = (
        with_calendar(daily_ids, dates)
        .select(
            first(DATE_COLUMN).over(id_window).alias("cohort_date"),
            DATE_COLUMN,
            (cohort_age + 1 == row_number().over(id_window)).alias("never_absent"),
        )
        .groupBy("cohort_date", DATE_COLUMN)
        .agg(count("*").alias("listed"), count_if("never_absent").alias("unbroken"))
    )
    # Each cohort's map is bounded: at most one entry per snapshot.
    entries = collect_list(struct(DATE_COLUMN, struct("listed", "unbroken")))
    cohorts = counts.groupBy("cohort_date").agg(map_from_entries(entries).alias("on"))

    def get_count(date_column: str, metric: str) -> Column:
        return coalesce(try_element_at("on", col(date_column))[metric], lit(0))

    return (
        cohorts.withColumn(DATE_COLUMN, explode(lit(dates).cast("array<date>")))
        .filter(col(DATE_COLUMN) >= col("cohort_date"))
        .select(
            "cohort_date",
            DATE_COLUMN,
            get_count("cohort_date", "listed").alias("cohort_size"),
            get_count(DATE_COLUMN, "listed").alias("listed"),
            get_count(DATE_COLUMN, "unbroken").alias("unbroken"),
        )
        .withColumn("listed_pct", percent("listed", "cohort_size"))
    )
