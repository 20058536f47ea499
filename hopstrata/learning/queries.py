"""Entry points that train and apply the models on a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from hopstrata.learning.listings import (
    count_imputed_types,
    predict_delisting_risk,
    predict_types,
)
from hopstrata.learning.states import infer_states
from hopstrata.learning.territories import assign_territories
from hopstrata.learning.trends import forecast_counts
from hopstrata.operators.conform import conform_feed
from hopstrata.sources.tables import SNAPSHOTS


def predict_brewery_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a type for every listing, to impute missing and unknown types in reports."""
    return predict_types(SNAPSHOTS.read(spark, data_dir))


def completed_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries by day and type, reporting observed and predicted counts separately."""
    return count_imputed_types(SNAPSHOTS.read(spark, data_dir))


def predict_delisting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the delisting probability of each listing in the first snapshot."""
    return predict_delisting_risk(SNAPSHOTS.read(spark, data_dir))


def infer_missing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a state for every listing, to impute missing states."""
    return infer_states(SNAPSHOTS.read(spark, data_dir))


def brewery_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the listings that have coordinates into 20 compact territories."""
    return assign_territories(SNAPSHOTS.read(spark, data_dir))


def forecast_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each state's trend and forecast its count one week after the latest snapshot."""
    return forecast_counts(conform_feed(SNAPSHOTS.read(spark, data_dir)))
