"""Normalize names, phone numbers and URLs."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

MIN_PHONE_DIGITS = 7


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def match_key(text: Column) -> Column:
    """Trim and lowercase the text, returning null if the result is empty."""
    return null_if_empty(lower(trim(text)))


def composite_key(*parts: Column) -> Column:
    """Concatenate the parts, length-prefixed to avoid key collisions. Null if any part is null."""
    return concat(*(concat(length(part), lit(":"), part) for part in parts))


def extract_digits(text: Column) -> Column:
    """Return the digits 0-9 in the text, including leading zeros, or null if there are none."""
    return null_if_empty(regexp_replace(text, "[^0-9]+", ""))


def phone_key(phone: Column) -> Column:
    """Return a phone number's digits, or null if unusable as a key (too short or all zeros)."""
    valid_pattern = rf"\A(?!0*+\z)[0-9]{{{MIN_PHONE_DIGITS},}}"
    return null_if_empty(regexp_extract(extract_digits(phone), valid_pattern, 0))


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without ``www.``, or null if it is not a hostname."""
    host_pattern = (
        r"\A(?:https?://)?+(?:www\.)?+([a-z0-9-]*+\.[a-z0-9.-]*+)(?:[/?#:]|\z)"
    )
    return null_if_empty(regexp_extract(lower(trim(url)), host_pattern, 1))


def normalize_unicode(text: Column, form: str) -> Column:
    """Convert the text to a Unicode normalization form, such as ``NFC`` or ``NFD``.

    Spark has no built-in for this. ASCII text is already normalized in every form, so only
    non-ASCII values are sent to the Python UDF.
    """

    @arrow_udf("string")
    def normalize(values: pa.Array) -> pa.Array:
        normalized = [
            unicodedata.normalize(form, value)
            for value in values.drop_null().to_pylist()
        ]
        return pc.replace_with_mask(
            values, values.is_valid(), pa.array(normalized, values.type)
        )

    return coalesce(normalize(when(octet_length(text) > length(text), text)), text)


def unaccented_key(text: Column) -> Column:
    """Strip accents from the text, then lowercase and trim it."""
    return trim(lower(regexp_replace(normalize_unicode(text, "NFD"), r"\p{M}+", "")))
