"""Monitor schema drift and field coverage in raw records, distinguishing null from absent fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    explode_outer,
    lit,
    map_from_arrays,
    transform,
    when,
)

from hopstrata.feed import DATE_COLUMN, FEED_FIELDS
from hopstrata.functions.json_text import field_names, field_text, field_type, has_field
from hopstrata.operators.calendar import snapshot_dates, with_previous_count
from hopstrata.operators.counts import count_by, sum_where
from hopstrata.sources.records import PARSED, explode_array, parse_records
from hopstrata.storage.workspace import checkpoint


def count_field_types(records: DataFrame) -> DataFrame:
    """Count records by date, top-level ``field`` and ``json_type``.

    Records with no fields are counted under a null ``field``.
    """
    parsed = col(PARSED)
    fields = parse_records(records).withColumn(
        "field", explode_outer(field_names(parsed))
    )
    typed_fields = fields.withColumn("json_type", field_type(parsed, col("field")))
    return count_by(typed_fields, [DATE_COLUMN, "field", "json_type"])


def schema_drift(records: DataFrame) -> DataFrame:
    """Report which fields and JSON types were added, unchanged or removed since the previous date."""
    type_counts = checkpoint(count_field_types(records))
    non_null_fields = type_counts.filter(col("field").isNotNull())
    compared = with_previous_count(
        non_null_fields, ["field", "json_type"], snapshot_dates(type_counts)
    )
    return compared.withColumn(
        "drift",
        when(col("previous_n").isNull(), "first")
        .when(col("previous_n") == 0, "appeared")
        .when(col("n") == 0, "vanished")
        .otherwise("stable"),
    )


def required_field_coverage(
    files: DataFrame, fields: tuple[str, ...] = FEED_FIELDS
) -> DataFrame:
    """Count, per date, the JSON array records in which each required field is present and non-null."""
    parsed = col(PARSED)

    def get_field_status(name: Column) -> Column:
        return when(has_field(parsed, name), field_text(parsed, name).isNotNull())

    # Encode each field as true (populated), false (null) or null (absent). Few distinct patterns occur.
    records = parse_records(explode_array(files, "content"))
    patterns = records.select(
        DATE_COLUMN, transform(lit(list(fields)), get_field_status).alias("pattern")
    )
    # Zero-count placeholders keep dates with no records in the output.
    null_pattern = array_repeat(lit(None), len(fields))
    placeholders = (
        files.select(DATE_COLUMN).distinct().select(DATE_COLUMN, null_pattern, lit(0))
    )
    status_by_field = map_from_arrays(lit(list(fields)), "pattern")
    return (
        count_by(patterns, [DATE_COLUMN, "pattern"])
        .union(placeholders)
        .select(DATE_COLUMN, "n", explode(status_by_field).alias("field", "is_filled"))
        .groupBy(DATE_COLUMN, "field")
        .agg(
            F.sum("n").alias("records"),
            sum_where(col("is_filled").isNotNull()).alias("present"),
            sum_where(col("is_filled")).alias("filled"),
        )
        .withColumn("missing", col("present") == 0)
    )
