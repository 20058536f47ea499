"""Impute missing states from listings' location features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    struct,
    substring_index,
    when,
    xxhash64,
)

from hopstrata.functions.geo import grid_index
from hopstrata.functions.text import match_key, null_if_empty
from hopstrata.learning.classifier import assign_split
from hopstrata.operators.counts import count_by, most_frequent
from hopstrata.operators.joins import salted_join
from hopstrata.operators.listings import COORDINATES, latest_listings, with_position
from hopstrata.storage.workspace import checkpoint

# Grid cells of about 14, 55 and 220 km.
CELLS_PER_DEGREE = (8, 2, 0.5)

# Pseudocount added to the vote total, so that many unanimous votes outrank a single one.
SMOOTHING = 0.25


def _location_features() -> Column:
    """Return a listing's hashed location features. The country feature is always present."""
    country = match_key(col("country"))
    city = match_key(col("city"))
    postal_code = match_key(substring_index("postal_code", "-", 1))
    cells = (
        [grid_index(col(axis), resolution) for axis in COORDINATES]
        for resolution in CELLS_PER_DEGREE
    )
    # A feature requires a non-null first part; the country is only an optional qualifier.
    feature_parts = [
        [city, country],
        [city],
        [postal_code, country],
        [postal_code],
        *cells,
    ]
    features = (
        when(parts[0].isNotNull(), xxhash64(lit(feature_index), *parts))
        for feature_index, parts in enumerate(feature_parts)
    )
    return array_compact(array(*features, xxhash64(country)))


def infer_states(snapshots: DataFrame) -> DataFrame:
    """Predict each listing's state from its city, postal code, coordinates and country.

    Each feature predicts the most frequent state among the training listings that share it. A
    listing takes the prediction with the highest smoothed vote share, so coordinates or a postal
    code take precedence over a city name that occurs in several states.
    """
    fields = ["state", "country", "city", "postal_code", *COORDINATES]
    is_labelled = null_if_empty(col("state")).isNotNull()
    listings = checkpoint(
        with_position(latest_listings(snapshots, fields)).select(
            "id",
            assign_split(is_labelled).alias("usage"),
            "state",
            _location_features().alias("clues"),
        )
    )
    listing_features = listings.select(
        "id", "usage", "state", explode("clues").alias("clue")
    )
    is_training = col("usage") == "train"
    prediction = struct(
        F.max("n") / (F.sum("n") + SMOOTHING), most_frequent("state").alias("state")
    )
    votes = count_by(listing_features.filter(is_training), ["clue", "state"])
    feature_predictions = votes.groupBy("clue").agg(prediction.alias("verdict"))
    fallback_state = count_by(listings.filter(is_training), ["state"]).agg(
        most_frequent("state")
    )
    return (
        salted_join(listing_features, feature_predictions, ["clue"], "left")
        .groupBy("id", "usage", "state")
        .agg(F.max("verdict")["state"].alias("predicted_state"))
        .withColumn(
            "predicted_state", coalesce("predicted_state", fallback_state.scalar())
        )
    )
