"""Optional cleaning steps for silver, which otherwise preserves source values unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lower, max_by, struct, when

from hopstrata.feed import DATE_COLUMN, RETAINED_FIELDS, LOCATION_KEYS, STATE_KEYS
from hopstrata.functions.geo import parse_decimal
from hopstrata.functions.text import extract_digits, unaccented_key, normalize_unicode
from hopstrata.operators.conform import conform_location
from hopstrata.operators.counts import count_by, most_frequent, sum_counts, with_share
from hopstrata.operators.joins import join_on, salted_join
from hopstrata.operators.listings import COORDINATES, VALUE_FIELDS
from hopstrata.operators.partitioning import repartition_for_parallelism
from hopstrata.storage.workspace import checkpoint

# Placeholders that sources use for null. Brewery and place names are exempt, as they may be genuine.
PLACEHOLDERS = ("none", "nan", "n/a")
PROPER_NAMES = ("name", *LOCATION_KEYS)

_WHITESPACE_PATTERN = r"[ \t\r\n\xA0]+"
# Fast path for most values: printable ASCII words separated by single spaces.
_CLEAN_TEXT_PATTERN = r"\A[!-~]+(?: [!-~]+)*+\z"


def clean_fields(df: DataFrame) -> DataFrame:
    """Normalise Unicode, whitespace, null placeholders, brewery types and phones. Idempotent."""

    def normalize_whitespace(name: str) -> Column:
        collapsed = f"trim(regexp_replace({name}, r'{_WHITESPACE_PATTERN}', ' '))"
        return expr(
            f"if({name} RLIKE r'{_CLEAN_TEXT_PATTERN}', {name}, nullif({collapsed}, ''))"
        )

    def nullify_placeholder(name: str) -> Column:
        is_short = f"octet_length({name}) <= {max(map(len, PLACEHOLDERS))}"
        return expr(f"if({is_short} AND lower({name}) IN {PLACEHOLDERS}, NULL, {name})")

    non_name_fields = [name for name in RETAINED_FIELDS if name not in PROPER_NAMES]
    return (
        repartition_for_parallelism(df)
        .withColumns(
            {name: normalize_unicode(col(name), "NFC") for name in RETAINED_FIELDS}
        )
        .withColumns({name: normalize_whitespace(name) for name in RETAINED_FIELDS})
        .withColumns({name: nullify_placeholder(name) for name in non_name_fields})
        .withColumns(
            {
                "brewery_type": lower("brewery_type"),
                "phone": extract_digits(col("phone")),
            }
        )
    )


def cast_coordinates(df: DataFrame) -> DataFrame:
    """Cast coordinates to numbers, setting ``cast_failed`` where a non-null value becomes null."""
    parsed = {axis: parse_decimal(col(axis)) for axis in COORDINATES}
    lon_failed, lat_failed = (
        col(axis).isNotNull() & value.isNull() for axis, value in parsed.items()
    )
    return df.withColumns({**parsed, "cast_failed": lon_failed | lat_failed})


def deduplicate(snapshots: DataFrame) -> DataFrame:
    """Keep the last record per listing and date, with counts of its ``copies`` and ``variants``.

    Records with a null ID cannot be matched to a listing, so they are merged only if they share
    a ``record_no``.
    """
    dedup_keys = [DATE_COLUMN, "id", "_anonymous"]
    variants = (
        snapshots.withColumn("_anonymous", when(col("id").isNull(), col("record_no")))
        .groupBy(*dedup_keys, *VALUE_FIELDS)
        .agg(F.max("record_no").alias("record_no"), count("*").alias("copies"))
    )
    deduplicated = variants.groupBy(*dedup_keys).agg(
        F.max("record_no").alias("record_no"),
        max_by(struct(*VALUE_FIELDS), "record_no").alias("_values"),
        F.sum("copies").alias("copies"),
        count("*").alias("variants"),
    )
    return deduplicated.select(
        "record_no", DATE_COLUMN, "id", "_values.*", "copies", "variants"
    )


def city_spellings(df: DataFrame) -> DataFrame:
    """Map each city spelling to its most frequent variant, ignoring accents, case and padding."""
    return _build_spelling_map(count_by(conform_location(df), LOCATION_KEYS))


def canonical_city_counts(df: DataFrame) -> DataFrame:
    """Return the daily count, share and number of ``spellings`` for each canonical city name."""
    counts = checkpoint(count_by(conform_location(df), [DATE_COLUMN, *LOCATION_KEYS]))
    spelling_map = _build_spelling_map(sum_counts(counts, LOCATION_KEYS)).select(
        *LOCATION_KEYS, "canonical_city"
    )
    canonical_counts = (
        join_on(counts, spelling_map, LOCATION_KEYS, "left")
        .groupBy(DATE_COLUMN, *STATE_KEYS, col("canonical_city").alias("city"))
        .agg(count("city").alias("spellings"), F.sum("n").alias("n"))
    )
    return with_share(canonical_counts, [DATE_COLUMN])


def _build_spelling_map(counts: DataFrame) -> DataFrame:
    non_null_cities = counts.filter(col("city").isNotNull())
    spellings = checkpoint(
        non_null_cities.withColumn("_key", unaccented_key(col("city")))
    )
    city_keys = [*STATE_KEYS, "_key"]
    canonical_cities = spellings.groupBy(*city_keys).agg(
        most_frequent("city").alias("canonical_city"), F.sum("n").alias("city_n")
    )
    return salted_join(spellings, canonical_cities, city_keys).drop("_key")
