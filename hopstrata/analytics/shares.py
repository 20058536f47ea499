"""Daily counts and their shares of state, country and global totals.

All functions take a DataFrame with the silver schema.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from hopstrata.feed import BREWERY_TYPES, DATE_COLUMN, LOCATION_KEYS, STATE_KEYS
from hopstrata.operators.counts import (
    count_by,
    percent,
    rollup_counts,
    sum_counts,
    with_share,
)
from hopstrata.operators.joins import join_on, salted_join
from hopstrata.storage.workspace import checkpoint

# Each state fans out to one row per type, so this join uses a much lower salting threshold.
_STATES_PER_TASK = 1000


def rollup_by_location(silver: DataFrame) -> DataFrame:
    """Return global, country, state and city counts, with shares of the total and the parent."""
    rollup = checkpoint(rollup_counts(silver, LOCATION_KEYS, [DATE_COLUMN]))
    depth = col("depth")
    path = array(*LOCATION_KEYS)
    totals = rollup.filter(depth == 0).select(DATE_COLUMN, col("n").alias("_total"))
    parents = rollup.filter(depth < len(LOCATION_KEYS)).select(
        DATE_COLUMN,
        F.slice(path, 1, depth).alias("_parent"),
        col("n").alias("_parent_n"),
    )
    children = rollup.withColumn(
        "_parent", when(depth > 0, F.slice(path, 1, depth - 1))
    )
    # The totals have at most one row per day, so they are safe to broadcast.
    return (
        salted_join(children, parents, [DATE_COLUMN, "_parent"], "left")
        .join(broadcast(totals), DATE_COLUMN)
        .select(
            DATE_COLUMN,
            "depth",
            *LOCATION_KEYS,
            "n",
            percent("n", "_total").alias("pct_total"),
            percent("n", "_parent_n").alias("pct_parent"),
        )
    )


def compute_type_shares(silver: DataFrame) -> DataFrame:
    """Compare each type's share in each state with its overall share, including zero counts."""
    state_keys = [DATE_COLUMN, *STATE_KEYS]
    type_keys = [DATE_COLUMN, *STATE_KEYS, "brewery_type"]
    counts = checkpoint(count_by(silver, type_keys))
    state_totals = sum_counts(counts, state_keys).withColumnRenamed("n", "_state_n")
    type_totals = with_share(
        sum_counts(counts, [DATE_COLUMN, "brewery_type"]), [DATE_COLUMN]
    )
    overall = type_totals.select(
        DATE_COLUMN, "brewery_type", col("pct").alias("pct_overall")
    )
    # This per-day cross join is between two aggregates and yields exactly the output rows.
    pairs = salted_join(
        state_totals, overall, [DATE_COLUMN], rows_per_task=_STATES_PER_TASK
    )
    n = coalesce("n", lit(0))
    return (
        join_on(pairs, counts, type_keys, "left")
        .select(
            *type_keys,
            n.alias("n"),
            percent(n, "_state_n").alias("pct_state"),
            "pct_overall",
        )
        .withColumn("quotient", col("pct_state") / col("pct_overall"))
    )


def pivot_type_counts(silver: DataFrame) -> DataFrame:
    """Count rows per day and state, with columns for each documented type, null and all others."""
    brewery_type = col("brewery_type")
    return silver.groupBy(DATE_COLUMN, *STATE_KEYS).agg(
        *(count_if(brewery_type == name).alias(f"n_{name}") for name in BREWERY_TYPES),
        count_if(brewery_type.isNull()).alias("n_untyped"),
        count_if(~brewery_type.isin(*BREWERY_TYPES)).alias("n_other"),
        count("*").alias("total"),
    )


def rank_top_cities(silver: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` cities per state and day, including ties, with their shares.

    The window ranks distinct listing counts rather than cities. N rows yield fewer than sqrt(2N)
    distinct counts, so each window partition stays small however many cities a state has.
    """
    state_keys = [DATE_COLUMN, *STATE_KEYS]
    city_counts = checkpoint(count_by(silver, [DATE_COLUMN, *LOCATION_KEYS]))
    n = col("n")
    histogram = city_counts.groupBy(*state_keys, "n").agg(
        count("city").alias("ranked"), F.sum(n).alias("rows")
    )
    state_window = Window.partitionBy(*state_keys)
    rank_window = state_window.orderBy(n.desc())
    state_total = F.sum("rows").over(state_window)
    ranks = histogram.select(
        *state_keys,
        "n",
        (F.sum("ranked").over(rank_window) - col("ranked") + 1)
        .cast("int")
        .alias("city_rank"),
        percent(n, state_total).alias("pct_state"),
        percent(F.sum(n * col("ranked")).over(rank_window), state_total).alias(
            "cumulative_pct"
        ),
    )
    named_cities = city_counts.filter(col("city").isNotNull())
    return salted_join(
        named_cities, ranks.filter(col("city_rank") <= top_n), [*state_keys, "n"]
    )
