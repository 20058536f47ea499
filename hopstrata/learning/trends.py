"""Forecast daily counts using linear regression."""

from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from hopstrata.feed import DATE_COLUMN, STATE_KEYS
from hopstrata.operators.calendar import snapshot_dates
from hopstrata.operators.counts import count_by, sum_where
from hopstrata.storage.workspace import checkpoint


def forecast_counts(
    silver: DataFrame, keys: tuple[str, ...] = STATE_KEYS, days_ahead: int = 7
) -> DataFrame:
    """Fit a least-squares line to each group's snapshot counts and extrapolate by ``days_ahead``.

    A group missing from a snapshot has a count of 0. Zeros do not contribute to the sums below and
    all groups share the same dates, so no gap filling is needed.
    """
    counts = checkpoint(count_by(silver, [DATE_COLUMN, *keys]))
    dates = snapshot_dates(counts) or [date.today()]
    days = [(snapshot_date - dates[-1]).days for snapshot_date in dates]
    scaled_variance = len(days) * sum(day * day for day in days) - sum(days) ** 2

    day = datediff(DATE_COLUMN, lit(dates[-1]))
    total = F.sum("n").cast("double")
    scaled_covariance = F.sum(day * col("n")).cast("double") * len(days) - total * sum(
        days
    )
    slope = scaled_covariance / scaled_variance if scaled_variance else lit(0.0)

    def predict(day_offset: int) -> Column:
        return total / len(days) + slope * (day_offset - fmean(days))

    return counts.groupBy(*keys).agg(
        sum_where(day == 0).alias("latest_n"),
        predict(0).alias("fitted_n"),
        predict(days_ahead).alias("forecast_n"),
    )
