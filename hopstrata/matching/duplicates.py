"""Detect breweries listed under multiple ids, using the latest record for each id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from hopstrata.functions.text import composite_key, match_key, null_if_empty, phone_key
from hopstrata.operators.components import with_component
from hopstrata.operators.counts import count_by, filter_by_min_count
from hopstrata.operators.joins import salted_join
from hopstrata.operators.listings import latest_listings
from hopstrata.operators.similar_text import find_similar_pairs
from hopstrata.storage.workspace import checkpoint

_POSTAL_AREA_KEYS = ["country", "postal_code"]
# Output is quadratic in the number of ids sharing a name, so use a much lower salting threshold.
_IDS_PER_TASK = 1000


def find_similar_name_pairs(snapshots: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find listing pairs in the same postal code whose names are within ``max_edits`` edits.

    Only distinct names are compared; matching names are then joined back to their ids.
    """
    normalized = latest_listings(snapshots, ["name", *_POSTAL_AREA_KEYS]).select(
        "id",
        *(null_if_empty(col(name)).alias(name) for name in _POSTAL_AREA_KEYS),
        match_key(col("name")).alias("text"),
    )
    listings = checkpoint(normalized.dropna())
    name_counts = checkpoint(count_by(listings, [*_POSTAL_AREA_KEYS, "text"]))
    exact_matches = filter_by_min_count(name_counts, 2).select(
        *_POSTAL_AREA_KEYS, "text", "text", lit(0)
    )
    pairs = find_similar_pairs(
        name_counts.drop("n"), _POSTAL_AREA_KEYS, max_edits
    ).union(exact_matches)
    for side in "ab":
        ids = listings.withColumnsRenamed({"id": side, "text": f"text_{side}"})
        join_keys = [*_POSTAL_AREA_KEYS, f"text_{side}"]
        pairs = salted_join(ids, pairs, join_keys, rows_per_task=_IDS_PER_TASK)
    return pairs.filter((col("edits") > 0) | (col("a") < col("b"))).select(
        least("a", "b").alias("id_a"),
        greatest("a", "b").alias("id_b"),
        *_POSTAL_AREA_KEYS,
        "edits",
    )


def cluster_linked_listings(snapshots: DataFrame) -> DataFrame:
    """Cluster listings linked directly or transitively by phone, or by name and address.

    Phones and addresses are the graph's nodes, and each listing is an edge from its phone to its
    address. A phone shared by thousands of listings thus adds one node, not millions of pairs.
    """
    address_cols = ("name", "address_1", "city")
    address_key = composite_key(*map(col, address_cols))
    listing_keys = (
        latest_listings(snapshots, ["phone", *address_cols])
        .withColumns({name: match_key(col(name)) for name in address_cols})
        .select("id", phone_key(col("phone")).alias("a"), address_key.alias("b"))
    )
    listings = checkpoint(listing_keys.withColumn("node", coalesce("a", "b")))
    linkable = listings.select("id", "node").dropna()
    members = checkpoint(
        with_component(linkable, "node", listings.dropna()).drop("node")
    )
    clusters = members.groupBy("component").agg(
        F.min("id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    singletons = listings.filter(col("node").isNull()).select("id", "id", lit(1))
    return (
        salted_join(members, clusters, ["component"])
        .drop("component")
        .union(singletons)
    )
