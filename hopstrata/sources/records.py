"""Parse feed records from JSON arrays, JSON lines and CSV files stored in a table."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_union,
    col,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import DecimalType, StructType

from hopstrata.feed import DATE_COLUMN, FEED_FIELDS
from hopstrata.functions.csv_text import split_csv_rows, parse_csv_values
from hopstrata.functions.json_text import (
    split_array_objects,
    field_columns,
    parse_flat_fields,
    parse_object,
)
from hopstrata.operators.partitioning import repartition_for_parallelism
from hopstrata.storage.layout import quote_identifier

PARSED = "parsed"
FLAT = "_flat"

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def explode_array(df: DataFrame, json_column: str, checked: bool = False) -> DataFrame:
    """Explode the array in ``json_column`` into one ``record`` and ``element_no`` per object.

    Anything but a complete, valid JSON array of objects yields no rows; truncated arrays are not
    partially parsed. Set ``checked`` only if every row that is used is known to be valid.
    """
    objects = split_array_objects(col(json_column), checked)
    exploded_df = repartition_for_parallelism(df).select(
        "*", posexplode(objects).alias("element_no", "record")
    )
    return exploded_df.drop(json_column).withColumn("element_no", col("element_no") + 1)


def parse_records(records: DataFrame) -> DataFrame:
    """Add the column ``PARSED``, which is null unless ``record`` is one valid JSON object."""
    return records.select("*", parse_object(col("record")).alias(PARSED))


def parse_fields(records: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Parse ``fields`` into ``FLAT`` for non-nested records; otherwise fall back to ``PARSED``."""
    record = col("record")
    field_names = list(dict.fromkeys(fields))
    flat_df = records.select("*", parse_flat_fields(record, field_names).alias(FLAT))
    return flat_df.select("*", parse_object(when(isnull(FLAT), record)).alias(PARSED))


def with_fields(records: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Replace ``record`` with its ``fields`` as raw string columns."""
    columns = field_columns(PARSED, fields, FLAT)
    return (
        parse_fields(records, fields).select("*", *columns).drop("record", PARSED, FLAT)
    )


def to_json_records(df: DataFrame) -> DataFrame:
    """Serialize feed rows to a JSON ``record`` column, keeping the date column.

    Nulls are written explicitly because an absent key would count as a missing field.
    """
    record = to_json(struct(*FEED_FIELDS), _LOSSLESS_JSON_OPTIONS)
    return df.select(DATE_COLUMN, record.alias("record"))


def row_to_json_record(schema: StructType) -> Column:
    """Serialize all columns of a typed row to a JSON ``record``; missing feed fields are null."""
    values = dict.fromkeys(FEED_FIELDS, lit(None).cast("string"))
    for field in schema:
        # Cast decimals to strings because the JSON writer uses scientific notation for small ones.
        value, is_decimal = col(quote_identifier(field.name)), isinstance(
            field.dataType, DecimalType
        )
        values[field.name] = value.try_cast("string") if is_decimal else value
    row = struct(*(value.alias(name) for name, value in values.items()))
    return to_json(row, _LOSSLESS_JSON_OPTIONS).alias("record")


def parse_valid_lines(lines: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Extract ``id`` and ``fields``, keeping only lines that contain a JSON object with an id."""
    return with_fields(repartition_for_parallelism(lines), ("id", *fields)).filter(
        col("id").isNotNull()
    )


def parse_csv_records(files: DataFrame) -> DataFrame:
    """Explode each CSV file in ``content`` into data rows, using that file's header.

    Each row has its ``row_no`` in the file, its raw ``line`` and the feed fields, null where
    the file lacks the column. ``record`` holds these fields and the file's other columns as JSON.
    ``ragged`` flags rows with more or fewer values than the header.
    """
    passthrough_columns = [name for name in files.columns if name != "content"]
    header = col("_header")
    field_names = array_union(lit(list(FEED_FIELDS)), array_compact(header))
    indices = transform(
        "_names", lambda name: (array_position(header, name) - 1).cast("int")
    )
    parsed_df = (
        repartition_for_parallelism(files)
        .select(*passthrough_columns, split_csv_rows(col("content")).alias("_rows"))
        .withColumn("_header", parse_csv_values(get("_rows", 0)))
        .withColumns({"_width": size(header), "_names": field_names})
        .withColumn("_places", indices)
        .select("*", posexplode_outer("_rows").alias("row_no", "line"))
        .filter(col("row_no") > 0)
        # Use a generator expression so the split is not re-evaluated in downstream filters.
        .withColumn("_values", explode(array(parse_csv_values(col("line")))))
    )
    return parsed_df.selectExpr(
        *passthrough_columns,
        "row_no",
        "line",
        "size(_values) != _width AS ragged",
        *(
            f"get(_values, _places[{i}]) AS {name}"
            for i, name in enumerate(FEED_FIELDS)
        ),
        "to_json(map_from_arrays(_names, transform(_places, at -> get(_values, at)))) AS record",
    )
