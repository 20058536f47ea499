"""Parse CSV text stored in a string column.

Spark's CSV reader applies one header to all files. These expressions allow a different header per
file. Quoting follows RFC 4180: a quoted value may contain commas, line breaks and doubled quotes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

_QUOTED = r'"(?:[^"]++|"")*+"'
_VALUE = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_NEXT_ROW = rf"\G(?:\A\x{{FEFF}})?+({_VALUE}(?:,{_VALUE})*+)(?:\r?\n|\z)"
_NEXT_VALUE = rf"\G({_VALUE}),"


def split_csv_rows(content: Column) -> Column:
    """Split CSV content into raw rows, dropping a leading byte order mark and empty lines."""
    return array_remove(regexp_extract_all(content, lit(_NEXT_ROW)), "")


def parse_csv_values(row: Column) -> Column:
    """Parse a CSV row into unquoted values. Empty values become null, whether quoted or not."""

    def unquote(value: Column) -> Column:
        unescaped = replace(substring(value, 2, length(value) - 2), lit('""'), lit('"'))
        return (
            when(value.isin("", '""'), None)
            .when(value.startswith('"') & value.endswith('"'), unescaped)
            .otherwise(value)
        )

    return transform(
        regexp_extract_all(concat(row, lit(",")), lit(_NEXT_VALUE)), unquote
    )
