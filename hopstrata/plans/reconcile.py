"""Reconcile silver and the gold city report against bronze in a fully loaded lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit

from hopstrata.feed import DATE_COLUMN, RETAINED_FIELDS, LOCATION_KEYS
from hopstrata.operators.conform import conform_location
from hopstrata.operators.partitioning import repartition_for_parallelism
from hopstrata.plans.gold import read_report
from hopstrata.plans.lake import Lake
from hopstrata.plans.reports import BY_CITY
from hopstrata.sources.records import with_fields


def reconcile(lake: Lake) -> DataFrame:
    """Return each layer's count and silver's missing and surplus row counts per date and city.

    A modified record counts as both missing and surplus. The layers are unioned and aggregated
    instead of joined, so each is scanned once and skewed cities are distributed across all tasks.
    """
    bronze = conform_location(
        with_fields(repartition_for_parallelism(lake.bronze.read()), RETAINED_FIELDS)
    )
    layers = (
        bronze.select(DATE_COLUMN, *RETAINED_FIELDS, lit(1).alias("bronze_rows"))
        .unionByName(lake.silver.read().withColumn("silver_rows", lit(1)), True)
        .unionByName(read_report(lake, BY_CITY).withColumnRenamed("n", "gold_n"), True)
    )
    count_columns = ("bronze_rows", "silver_rows", "gold_n")
    totals = [coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns]
    count_diff = col("bronze_rows") - col("silver_rows")
    city_counts = (
        layers.groupBy(DATE_COLUMN, *RETAINED_FIELDS)
        .agg(*totals)
        .groupBy(DATE_COLUMN, *LOCATION_KEYS)
        .agg(
            *totals,
            F.sum(greatest(count_diff, lit(0))).alias("missing_rows"),
            F.sum(greatest(-count_diff, lit(0))).alias("surplus_rows"),
        )
    )
    is_consistent = "missing_rows = 0 AND surplus_rows = 0 AND gold_n = bronze_rows"
    return city_counts.withColumn("consistent", expr(is_consistent))
