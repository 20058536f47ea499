"""Entry points for running the matching jobs on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from hopstrata.matching import duplicates
from hopstrata.matching.linkage import SOURCE_FIELDS, Linkage
from hopstrata.matching.rules import RULE_FIELDS, match_by_rules
from hopstrata.operators.listings import latest_listings
from hopstrata.sources.records import parse_csv_records
from hopstrata.sources.tables import CSV_FILES, SNAPSHOTS


def _read_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_csv_records(CSV_FILES.read(spark, data_dir)).filter("NOT ragged")


def _build_linkage(spark: SparkSession, data_dir: str) -> Linkage:
    listings = latest_listings(SNAPSHOTS.read(spark, data_dir), SOURCE_FIELDS)
    return Linkage(_read_csv_rows(spark, data_dir), listings)


def near_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of likely duplicate listings by fuzzy name matching."""
    return duplicates.find_similar_name_pairs(SNAPSHOTS.read(spark, data_dir))


def duplicate_listing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing to a cluster of duplicates linked by phone, or by name and address."""
    return duplicates.cluster_linked_listings(SNAPSHOTS.read(spark, data_dir))


def match_csv_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each external CSV row to a listing by id, by phone, or by name and postal code."""
    listings = latest_listings(SNAPSHOTS.read(spark, data_dir), RULE_FIELDS)
    return match_by_rules(_read_csv_rows(spark, data_dir), listings)


def learned_listing_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each external CSV row to its most probable listing using learned match weights."""
    return _build_linkage(spark, data_dir).best_matches()


def linkage_field_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learned match weights for name, address, phone and position."""
    return _build_linkage(spark, data_dir).field_weights()
