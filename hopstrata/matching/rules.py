"""Match external rows to the directory using deterministic rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    inline_outer,
    lit,
    struct,
    when,
)

from hopstrata.functions.text import composite_key, match_key, null_if_empty, phone_key
from hopstrata.operators.joins import salted_join

# In priority order, from most to least reliable.
RULES = ("id", "phone", "name")
RULE_FIELDS = ("name", "phone", "postal_code")


def _explode_rule_keys() -> Column:
    """Generate a (``rule``, ``key``) row per applicable rule, or one null row if none applies."""
    keys = (
        null_if_empty(col("id")),
        phone_key(col("phone")),
        composite_key(null_if_empty(col("postal_code")), match_key(col("name"))),
    )
    rule_keys = (
        struct(lit(i).alias("rule"), key.alias("key")) for i, key in enumerate(keys)
    )
    return inline_outer(
        F.filter(array(*rule_keys), lambda entry: entry["key"].isNotNull())
    )


def match_by_rules(csv_rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the highest-priority matching rule and the matched listing for each CSV row.

    Listings are pre-aggregated by rule and key to the number of ``candidates`` and the smallest
    id, so each CSV row joins to at most three rows regardless of how common its phone or name is.
    """
    index = (
        listings.select("id", _explode_rule_keys())
        .dropna()
        .groupBy("rule", "key")
        .agg(struct(F.min("id").alias("id"), count("*").alias("n")).alias("found"))
    )
    lookup_keys = csv_rows.select("file_id", "row_no", "name", _explode_rule_keys())
    rule_match = when(col("found").isNotNull(), struct("rule", "found"))
    best_match = col("best")
    return (
        salted_join(lookup_keys, index, ["rule", "key"], "left")
        .groupBy("file_id", "row_no", "name")
        .agg(F.min(rule_match).alias("best"))
        .select(
            "file_id",
            "name",
            coalesce(get(lit(list(RULES)), best_match["rule"]), lit("none")).alias(
                "matched_by"
            ),
            best_match["found"]["id"].alias("matched_id"),
            coalesce(best_match["found"]["n"], lit(0)).alias("candidates"),
        )
    )
