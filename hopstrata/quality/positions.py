"""Detect coordinate outliers within each city and repair common data entry errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    struct,
    translate,
    when,
)

from hopstrata.feed import LOCATION_KEYS
from hopstrata.functions.geo import distance_km, is_valid_position, parse_decimal
from hopstrata.operators.conform import conform_location
from hopstrata.operators.joins import salted_join
from hopstrata.operators.listings import (
    COORDINATES,
    latest_listings,
    filter_valid_positions,
)
from hopstrata.operators.ordering import exact_percentiles
from hopstrata.storage.workspace import checkpoint

MAX_DISTANCE_KM = 100
MIN_CITY_LISTINGS = 5

_CENTRE_COLUMNS = tuple(f"centre_{axis}" for axis in COORDINATES)


def city_centres(positions: DataFrame) -> DataFrame:
    """Return the median position of each city with at least ``MIN_CITY_LISTINGS`` positions.

    The median is exact and, unlike the mean, is robust to outliers.
    """
    unpivoted = positions.unpivot(
        list(LOCATION_KEYS), list(COORDINATES), "axis", "degrees"
    )
    medians = exact_percentiles(
        unpivoted, [*LOCATION_KEYS, "axis"], "degrees", {"median": 50}
    )
    centre_exprs = (
        F.max(when(col("axis") == axis, col("median"))).alias(name)
        for axis, name in zip(COORDINATES, _CENTRE_COLUMNS, strict=True)
    )
    return (
        medians.filter(col("total") >= MIN_CITY_LISTINGS)
        .groupBy(*LOCATION_KEYS)
        .agg(*centre_exprs)
    )


def find_position_outliers(
    snapshots: DataFrame, max_distance_km: float = MAX_DISTANCE_KM
) -> DataFrame:
    """Return listings with a valid position more than ``max_distance_km`` from their city centre."""
    positions = checkpoint(filter_valid_positions(_listings_in_cities(snapshots)))
    distance = _distance_to_centre(*map(col, COORDINATES))
    return (
        salted_join(positions, city_centres(positions), LOCATION_KEYS)
        .select("id", *LOCATION_KEYS, *_CENTRE_COLUMNS, distance.alias("distance_km"))
        .filter(col("distance_km") > max_distance_km)
    )


def find_position_repairs(
    snapshots: DataFrame, max_distance_km: float = MAX_DISTANCE_KM
) -> DataFrame:
    """Return corrected positions that put listings within ``max_distance_km`` of their city centre.

    ``repair`` names the first successful fix: decimal commas only, then swapped axes or a sign flip.
    """
    listings = checkpoint(_listings_in_cities(snapshots))
    parsed = {axis: parse_decimal(translate(axis, ",", ".")) for axis in COORDINATES}
    has_comma = concat(*COORDINATES).contains(",")
    listings_with_centres = salted_join(
        listings, city_centres(filter_valid_positions(listings)), LOCATION_KEYS
    )

    def try_repair(repair: Column | str, longitude: Column, latitude: Column) -> Column:
        is_near_centre = _distance_to_centre(longitude, latitude) <= max_distance_km
        position = longitude.alias("longitude"), latitude.alias("latitude")
        repaired = struct(lit(repair).alias("repair"), *position)
        return when(is_valid_position(longitude, latitude) & is_near_centre, repaired)

    lon, lat = map(col, COORDINATES)
    first_valid_repair = coalesce(
        try_repair(when(col("has_comma"), "decimal_comma"), lon, lat),
        try_repair("swapped_axes", lat, lon),
        try_repair("longitude_sign", -lon, lat),
        try_repair("latitude_sign", lon, -lat),
    )
    return (
        listings_with_centres.withColumns({**parsed, "has_comma": has_comma})
        .select("id", inline(array(first_valid_repair)))
        .filter(col("repair").isNotNull())
    )


def _listings_in_cities(snapshots: DataFrame) -> DataFrame:
    listings = latest_listings(snapshots, [*LOCATION_KEYS, *COORDINATES])
    return conform_location(listings).dropna(subset=LOCATION_KEYS)


def _distance_to_centre(longitude: Column, latitude: Column) -> Column:
    return distance_km(longitude, latitude, *map(col, _CENTRE_COLUMNS))
