"""Group listings by name or website host, using the latest record of each listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    sort_array,
    trim,
)

from hopstrata.feed import LOCATION_KEYS
from hopstrata.functions.text import match_key, null_if_empty, extract_host
from hopstrata.operators.conform import conform_location
from hopstrata.operators.listings import latest_listings

ADDRESS_PARTS = ("address_1", "address_2", "city", "state", "postal_code", "country")


def count_addresses_by_name(snapshots: DataFrame) -> DataFrame:
    """Count the listings for each name and address, and how many have a phone number."""
    address = concat_ws(", ", *(null_if_empty(trim(part)) for part in ADDRESS_PARTS))
    return (
        latest_listings(snapshots, ["name", "phone", *ADDRESS_PARTS])
        .groupBy(
            match_key(col("name")).alias("name_key"),
            null_if_empty(address).alias("address"),
        )
        .agg(
            count("*").alias("listings"),
            count_if(col("phone") != "").alias("with_phone"),
        )
        .filter(col("name_key").isNotNull())
    )


def collect_addresses_by_name(snapshots: DataFrame) -> DataFrame:
    """Return one row per name, with a sorted array of its distinct addresses.

    Each array must fit in a single row. Use ``count_addresses_by_name`` if a name may have
    many millions of addresses.
    """
    return (
        count_addresses_by_name(snapshots)
        .groupBy("name_key")
        .agg(
            F.sum("listings").alias("listings"),
            sort_array(collect_list("address")).alias("addresses"),
            F.sum("with_phone").alias("with_phone"),
        )
    )


def find_shared_hosts(snapshots: DataFrame, min_listings: int = 2) -> DataFrame:
    """Return hosts used by at least ``min_listings`` listings, with country and city counts."""
    listings = latest_listings(
        snapshots, ["website_url", "brewery_type", *LOCATION_KEYS]
    )
    # Pre-aggregate by city to avoid the row expansion caused by multiple distinct counts.
    city_counts = (
        conform_location(listings)
        .groupBy(extract_host(col("website_url")).alias("host"), *LOCATION_KEYS)
        .agg(
            count("*").alias("n"),
            count_if(col("brewery_type") == "closed").alias("closed"),
        )
        .filter(col("host").isNotNull())
    )
    host_counts = city_counts.groupBy("host").agg(
        F.sum("n").alias("listings"),
        count_distinct("country").alias("countries"),
        count(concat(*LOCATION_KEYS)).alias("cities"),
        F.sum("closed").alias("closed_listings"),
    )
    return host_counts.filter(col("listings") >= min_listings)
