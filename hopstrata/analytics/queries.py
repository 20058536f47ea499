"""Entry points that run the analytics queries on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from hopstrata.analytics import chains, estimates, maps, shares
from hopstrata.operators.conform import conform_feed
from hopstrata.operators.listings import located_listings
from hopstrata.operators.nearest import nearest_neighbours
from hopstrata.sources.tables import SNAPSHOTS
from hopstrata.storage.workspace import new_scratch_path


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily counts from city to global level, for a drill-down dashboard."""
    return shares.rollup_by_location(conform_feed(SNAPSHOTS.read(spark, data_dir)))


def type_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how over- or under-represented each brewery type is in each state."""
    return shares.compute_type_shares(conform_feed(SNAPSHOTS.read(spark, data_dir)))


def state_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the state and type report to one column per type."""
    return shares.pivot_type_counts(conform_feed(SNAPSHOTS.read(spark, data_dir)))


def top_cities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three cities per state and day, with their share of the state's listings."""
    return shares.rank_top_cities(conform_feed(SNAPSHOTS.read(spark, data_dir)))


def name_address_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brewery name with an array of its addresses."""
    return chains.collect_addresses_by_name(SNAPSHOTS.read(spark, data_dir))


def name_address_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per brewery name and address. Scales to any number of addresses per name."""
    return chains.count_addresses_by_name(SNAPSHOTS.read(spark, data_dir))


def website_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the website hosts of chains and shared platforms, with their geographic coverage."""
    return chains.find_shared_hosts(SNAPSHOTS.read(spark, data_dir))


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries per grid cell at three zoom levels."""
    return maps.build_heat_map(SNAPSHOTS.read(spark, data_dir))


def brewery_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high brewery density, regardless of city names and borders."""
    return maps.find_dense_districts(SNAPSHOTS.read(spark, data_dir))


def nearest_brewery(
    spark: SparkSession, data_dir: str, max_distance_km: float = 50
) -> DataFrame:
    """Find each brewery's nearest neighbour within ``max_distance_km``, if any."""
    return nearest_neighbours(
        located_listings(SNAPSHOTS.read(spark, data_dir)), max_distance_km
    )


def approx_distinct_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct listing counts per country."""
    sketches = estimates.ListingSketches(spark, new_scratch_path(spark, "sketches"))
    sketches.load(SNAPSHOTS.read(spark, data_dir))
    return sketches.estimates()


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent names, phone numbers, websites and cities."""
    return estimates.find_frequent_values(SNAPSHOTS.read(spark, data_dir))


def approx_state_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bounding box and centre of each state."""
    return estimates.estimate_state_extents(SNAPSHOTS.read(spark, data_dir))


def sampled_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily type report from a 10% sample of the rows."""
    return estimates.estimate_type_counts(SNAPSHOTS.read(spark, data_dir))
