"""Deduplicate raw snapshot rows to one row per listing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, max_by, min_by, struct, when

from hopstrata.feed import DATE_COLUMN, RETAINED_FIELDS
from hopstrata.functions.geo import is_valid_position, parse_decimal

VALUE_FIELDS = tuple(field for field in RETAINED_FIELDS if field != "id")
COORDINATES = ("longitude", "latitude")


def top_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], lowest: bool = False
) -> DataFrame:
    """Return the row with the highest ``order`` in each group, or the lowest if ``lowest`` is set.

    Uses an aggregate instead of a window: each task emits one row per group, which avoids skew.
    """
    agg_func = min_by if lowest else max_by
    values = struct(*(name for name in rows.columns if name not in keys))
    top_rows = rows.groupBy(*keys).agg(agg_func(values, struct(*order)).alias("_row"))
    return top_rows.select(*keys, "_row.*")


def _select_rows_with_id(snapshots: DataFrame, fields: Sequence[str]) -> DataFrame:
    return snapshots.filter(col("id").isNotNull()).select(
        "id", DATE_COLUMN, "record_no", *fields
    )


def daily_listings(
    snapshots: DataFrame, fields: Sequence[str] = VALUE_FIELDS
) -> DataFrame:
    """Return ``fields`` from the last ingested row per id and date, dropping null ids."""
    return top_row_per_group(
        _select_rows_with_id(snapshots, fields), ["id", DATE_COLUMN], ["record_no"]
    ).drop("record_no")


def latest_listings(
    snapshots: DataFrame, fields: Sequence[str] = VALUE_FIELDS
) -> DataFrame:
    """Return ``fields`` from each id's last row in the latest snapshot that contains it."""
    latest = top_row_per_group(
        _select_rows_with_id(snapshots, fields), ["id"], [DATE_COLUMN, "record_no"]
    )
    return latest.select("id", *fields)


def with_position(rows: DataFrame) -> DataFrame:
    """Parse the coordinates as numbers, setting both to null if the position is invalid."""
    parsed = rows.withColumns({axis: parse_decimal(col(axis)) for axis in COORDINATES})
    is_valid = is_valid_position(*map(col, COORDINATES))
    return parsed.withColumns({axis: when(is_valid, col(axis)) for axis in COORDINATES})


def filter_valid_positions(rows: DataFrame) -> DataFrame:
    """Parse the coordinates as numbers and keep only the rows with a valid position."""
    # The inline generator blocks predicate pushdown, which would reparse the text per condition.
    coordinates = struct(
        *(parse_decimal(col(axis)).alias(axis) for axis in COORDINATES)
    )
    other_columns = [name for name in rows.columns if name not in COORDINATES]
    parsed = rows.select(*other_columns, inline(array(coordinates)))
    return parsed.filter(is_valid_position(*map(col, COORDINATES)))


def located_listings(snapshots: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return the coordinates and ``fields`` of listings whose latest row has a valid position."""
    return filter_valid_positions(latest_listings(snapshots, [*fields, *COORDINATES]))


def changed_fields(old_col: str, new_col: str) -> Column:
    """Return the sorted names of the ``VALUE_FIELDS`` that differ between two struct columns."""
    diff_exprs = (
        f"if({old_col}.{name} <=> {new_col}.{name}, NULL, '{name}')"
        for name in sorted(VALUE_FIELDS)
    )
    return expr(f"array_compact(array({', '.join(diff_exprs)}))")
