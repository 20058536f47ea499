"""Predict a listing's brewery type and delisting risk from its fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    lower,
    map_keys,
    map_values,
    regexp_extract_all,
    try_element_at,
    when,
)

from hopstrata.feed import BREWERY_TYPES, DATE_COLUMN
from hopstrata.functions.text import is_blank, match_key
from hopstrata.learning.classifier import assign_split, fit_predict_probabilities
from hopstrata.operators.calendar import snapshot_dates
from hopstrata.operators.counts import count_by, grand_total, percent, sum_where
from hopstrata.operators.listings import latest_listings
from hopstrata.storage.workspace import checkpoint

# Missing values here are predictive: planned breweries lack an address, closing ones a phone.
DETAIL_FIELDS = (
    "address_1",
    "address_2",
    "postal_code",
    "longitude",
    "phone",
    "website_url",
)

# Fallback risk when there is no training data.
DEFAULT_RISK = 0.5


def _record_tokens(*categorical_fields: str) -> Column:
    """Build a presence token per detail field and a value token per categorical field."""
    presence_tokens = (
        when(is_blank(col(name)), f"lacks {name}").otherwise(f"has {name}")
        for name in DETAIL_FIELDS
    )
    value_tokens = (
        concat_ws(" ", lit(f"{name} is"), match_key(col(name)))
        for name in categorical_fields
    )
    return array(*presence_tokens, *value_tokens)


def _type_tokens() -> Column:
    name = coalesce(lower("name"), lit(""))
    words = regexp_extract_all(name, lit(r"[\p{L}\p{M}]+"), 0)
    return array_union(words, _record_tokens()).alias("tokens")


def _build_type_dataset(snapshots: DataFrame) -> DataFrame:
    split = assign_split(col("brewery_type").isin(*BREWERY_TYPES)).alias("usage")
    listings = latest_listings(snapshots, ["name", "brewery_type", *DETAIL_FIELDS])
    return listings.select("id", split, "brewery_type", _type_tokens())


def _with_predicted_type(df: DataFrame) -> DataFrame:
    probabilities = col("probabilities")
    top_class = array_max(
        arrays_zip(map_values(probabilities), map_keys(probabilities))
    )
    prediction = top_class.cast(
        "struct<confidence: double, predicted_type: string>"
    ).alias("best")
    scored = fit_predict_probabilities(df, "brewery_type").select("*", prediction)
    return scored.select(
        *df.drop("tokens").columns, "best.predicted_type", "best.confidence"
    )


def predict_types(snapshots: DataFrame) -> DataFrame:
    """Predict each listing's most probable type from its name tokens and missing fields."""
    return _with_predicted_type(_build_type_dataset(snapshots))


def count_imputed_types(snapshots: DataFrame) -> DataFrame:
    """Return the daily count and share of each documented type, after imputation.

    Rows with a missing or undocumented type are counted under the type predicted from their own
    fields.
    """
    brewery_type = col("brewery_type")
    n = col("n")
    is_observed = coalesce(brewery_type.isin(*BREWERY_TYPES), lit(False))
    to_impute = snapshots.filter(~is_observed).select(DATE_COLUMN, _type_tokens())
    train_df = _build_type_dataset(snapshots).filter("usage = 'train'")
    scored = _with_predicted_type(
        train_df.unionByName(to_impute, allowMissingColumns=True)
    )
    imputed = scored.filter("usage IS NULL").select(
        DATE_COLUMN, "predicted_type", lit(False), lit(1)
    )

    cleaned = snapshots.withColumn("brewery_type", when(is_observed, brewery_type))
    counts = checkpoint(count_by(cleaned, [DATE_COLUMN, "brewery_type"]))
    observed = counts.select(DATE_COLUMN, brewery_type, lit(True).alias("observed"), n)
    zero_counts = counts.select(
        DATE_COLUMN, explode(lit(list(BREWERY_TYPES))), lit(True), lit(0)
    )
    report = (
        observed.union(imputed)
        .union(zero_counts)
        .filter(brewery_type.isNotNull())
        .groupBy(DATE_COLUMN, brewery_type)
        .agg(
            sum_where(col("observed")).alias("observed_n"),
            sum_where(~col("observed")).alias("predicted_n"),
            F.sum(n).alias("n"),
        )
    )
    # Safe to broadcast: at most one row per calendar day.
    totals = broadcast(grand_total(counts, [DATE_COLUMN]))
    return (
        report.join(totals, DATE_COLUMN)
        .withColumn("pct", percent(n, "total"))
        .drop("total")
    )


def predict_delisting_risk(snapshots: DataFrame) -> DataFrame:
    """Predict the probability that each listing in the first snapshot is absent from the latest."""
    dates = snapshot_dates(snapshots)
    categorical_fields = ("brewery_type", "country")
    first_snapshot, latest_snapshot = (
        snapshots.filter(col(DATE_COLUMN).isin(date_slice))
        for date_slice in (dates[:1], dates[-1:])
    )
    still_listed = latest_snapshot.select("id", lit(True).alias("listed")).distinct()
    listings = (
        latest_listings(first_snapshot, [*categorical_fields, *DETAIL_FIELDS])
        .join(still_listed, "id", "left")
        .select(
            "id",
            assign_split(lit(True)).alias("usage"),
            col("listed").isNull().alias("delisted"),
            _record_tokens(*categorical_fields).alias("tokens"),
        )
    )
    predicted_risk = coalesce(try_element_at("probabilities", lit(True)), lit(0.0))
    risk = when(col("probabilities").isNull(), DEFAULT_RISK).otherwise(predicted_risk)
    scored = fit_predict_probabilities(listings, "delisted")
    return scored.select("id", "usage", "delisted", risk.alias("risk"))
