"""Strict, lossless parsing of JSON string columns, entirely in the JVM.

``from_json`` alone is unsuitable for a raw layer. It ignores content after the first value and
normalizes numbers, so ``1.50`` becomes ``1.5``. Here it only validates input and decodes strings;
the source text of all other values is extracted by regex. Both have limits, such as nesting depth,
so input they reject or cannot fully parse falls back to ``json_tokens``, with the same result.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    array_remove,
    array_size,
    coalesce,
    concat,
    explode,
    expr,
    forall,
    from_json,
    get,
    isnotnull,
    json_object_keys,
    lit,
    map_keys,
    map_values,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from hopstrata.functions.json_tokens import NUMBER, let, split_top_level

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Appended to the input. It is only parsed if the input is exactly one JSON value or contains the
# sentinel itself. An integer has only one representation, so a search rules out the latter.
_END_SENTINEL = 7305829146583920471

_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*+"'


def _container_pattern(depth: int) -> str:
    """Build a regex that matches an array or object nested at most ``depth`` levels deep."""
    inner = f"|{_container_pattern(depth - 1)}" if depth > 1 else ""
    return rf'[\[{{](?:[^"\[\]{{}}]+|{_STRING}{inner})*+[\]}}]'


# Each pattern's last match is the closing bracket, if it is reached and has no trailing content.
_CONTAINER = _container_pattern(32)
_NEXT_ELEMENT = rf"\G\s*[\[,]?\s*((?=\{{){_CONTAINER}|\](?=\s*\z))"
_NEXT_LITERAL = (
    rf"\G\s*[{{,]?\s*(?:{_STRING}\s*:\s*|(?=\}}\s*\z))"
    rf"(?:{_STRING}|null|([\w.+-]+|{_CONTAINER}|\}}))"
)

# These fast patterns also match inside strings, where inserting quotes always invalidates the JSON.
_COLON = r":[ \t\r\n]*+"
_NESTED_VALUE = rf"{_COLON}[\[{{]"
_NUMBER_VALUE = rf"{_COLON}({NUMBER})(?=[ \t\r\n]*+[,}}])"


def _count_parsed_objects(text: Column) -> Column:
    """Compute ``object_count`` for input that ``from_json`` accepts."""
    wrapped = concat(lit("["), text, lit(f',[{{"end_of_text":{_END_SENTINEL}}}]]'))

    def count_if_valid(values: Column) -> Column:
        elements = get(values, 0)
        sentinel = get(get(values, 1), 0)["end_of_text"]
        is_complete = (
            (size(values) == 2)
            & (sentinel == _END_SENTINEL)
            & ~text.contains(str(_END_SENTINEL))
        )
        return when(is_complete & forall(elements, isnotnull), size(elements))

    return let(
        from_json(
            wrapped, "array<array<struct<end_of_text:long>>>", _STRICT_JSON_OPTIONS
        ),
        count_if_valid,
    )


def _tokenize_array_objects(text: Column) -> Column:
    def keep_if_all_objects(parts: Column) -> Column:
        return when(forall(parts, lambda part: part.startswith("{")), parts)

    return let(split_top_level(text, "["), keep_if_all_objects)


def object_count(text: Column) -> Column:
    """Return the length of a valid JSON array containing only objects, or null for other input."""
    return coalesce(
        _count_parsed_objects(text), array_size(_tokenize_array_objects(text))
    )


def split_array_objects(text: Column, checked: bool = False) -> Column:
    """Return the source text of each object in a JSON array, or null if ``object_count`` is null.

    Set ``checked`` to skip revalidation when ``object_count`` is known to be non-null.
    """

    def extract_if_complete(matches: Column) -> Column:
        return when(array_contains(matches, "]"), array_remove(matches, "]"))

    objects = let(regexp_extract_all(text, lit(_NEXT_ELEMENT)), extract_if_complete)
    fast_path = (
        objects if checked else when(_count_parsed_objects(text).isNotNull(), objects)
    )
    return coalesce(fast_path, _tokenize_array_objects(text))


def to_single_line(text: Column) -> Column:
    """Remove line breaks and indentation. Strings in valid JSON never contain raw line breaks."""
    return regexp_replace(text, r"[\r\n]\s*", "")


def minify(text: Column) -> Column:
    """Remove all whitespace outside strings from valid JSON."""
    return regexp_replace(text, rf"({_STRING})|\s+", "$1")


def parse_object(text: Column) -> Column:
    """Parse a single JSON object for the ``field_*`` functions; return null for other input.

    The result is a one-row generator and must be used directly in a ``select``. Catalyst cannot
    push a filter through a generator, so filtering on a field does not parse the text again.
    """
    wrapped = concat(lit("["), text, lit(",{}]"))
    values = from_json(
        wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS
    ).alias("values")
    literals = regexp_extract_all(text, lit(_NEXT_LITERAL)).alias("literals")

    def build_if_complete(result: Column) -> Column:
        decoded = get(result["values"], 0)
        literals = result["literals"]
        is_complete = (size(result["values"]) == 2) & (
            get(literals, size(decoded)) == "}"
        )
        parts = map_keys(decoded), map_values(decoded), array_remove(literals, "}")
        return when(is_complete, _build_parsed_object(*parts))

    fast_path = let(struct(values, literals), build_if_complete)
    return explode(
        array(
            coalesce(
                fast_path, let(split_top_level(text, "{"), _parse_object_from_parts)
            )
        )
    )


def parse_flat_fields(text: Column, names: Sequence[str]) -> Column:
    """Return a struct with the ``field_text`` of ``names``. Much cheaper than ``parse_object``.

    Numbers are quoted before parsing to preserve their formatting. The result is also a one-row
    generator, and is null unless ``text`` is unambiguously one valid object with no nested values.
    """
    # The sentinel cannot collide: its name is not in ``names`` and no other number stays unquoted.
    sentinel = "_" * (max(map(len, names), default=0) + 1)
    record_schema = StructType([StructField(name, StringType()) for name in names]).add(
        sentinel, "long"
    )
    schema = (
        StructType().add("records", ArrayType(record_schema)).add("error", "string")
    )
    quoted = regexp_replace(text, _NUMBER_VALUE, ':"$1"')
    wrapped = concat(lit('{"records":['), quoted, lit(f',{{"{sentinel}":1}}]}}'))

    def extract_if_complete(result: Column) -> Column:
        records = result["records"]
        is_complete = (size(records) == 2) & (get(records, 1)[sentinel] == 1)
        return when(is_complete & result["error"].isNull(), get(records, 0))

    parsed = from_json(
        wrapped, schema, {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"}
    )
    return explode(
        array(when(~text.rlike(_NESTED_VALUE), let(parsed, extract_if_complete)))
    )


def _build_parsed_object(names: Column, decoded: Column, literals: Column) -> Column:
    reversed_names = reverse(names).alias("names_from_last")
    return struct(reversed_names, decoded.alias("decoded"), literals.alias("literals"))


def _parse_object_from_parts(parts: Column) -> Column:
    def decode(part: Column) -> Column:
        decoded = from_json(concat(lit("["), part, lit("]")), "array<string>")[0]
        return when(part.rlike('^["n]'), decoded).otherwise(part)

    names = F.filter(parts, lambda _, index: index % 2 == 0)
    values = F.filter(parts, lambda _, index: index % 2 == 1)
    literals = transform(
        values, lambda part: when(part.rlike('^["n]'), "").otherwise(part)
    )
    parsed = _build_parsed_object(
        transform(names, decode), transform(values, decode), literals
    )
    return when(parts.isNotNull(), parsed)


def object_keys(text: Column) -> Column:
    """Return the top-level field names of a valid JSON object, without parsing its values."""
    fallback = let(split_top_level(text, "{"), _parse_object_from_parts)
    return coalesce(json_object_keys(text), field_names(fallback))


def field_names(parsed: Column) -> Column:
    """Return the distinct top-level field names of a parsed object, including null fields."""
    return array_distinct(parsed["names_from_last"])


def has_field(parsed: Column, name: str | Column) -> Column:
    """Check whether a parsed object contains the field, even if its value is null."""
    return array_contains(parsed["names_from_last"], name)


def _literal_and_decoded(parsed: Column, name: str | Column) -> tuple[Column, Column]:
    """Return a field's source text (empty for a string or null) and its decoded value.

    Duplicate keys resolve to the last occurrence. A missing key is out of bounds and yields nulls.
    """
    names = parsed["names_from_last"]
    index = size(names) - array_position(names, name).cast("int")
    return get(parsed["literals"], index), get(parsed["decoded"], index)


def field_text(parsed: Column, name: str | Column) -> Column:
    """Return a field as text: strings decoded, other values verbatim, null if null or missing."""
    literal, decoded = _literal_and_decoded(parsed, name)
    return when(literal != "", literal).otherwise(decoded)


def field_type(parsed: Column, name: str | Column) -> Column:
    """Return the JSON type of an existing field: string, number, boolean, null, array or object."""
    literal, decoded = _literal_and_decoded(parsed, name)
    first_char = substring(coalesce(literal, decoded), 1, 1)
    return (
        when(decoded.isNull(), "null")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(literal.isin("true", "false"), "boolean")
        .when(literal != "", "number")
        .otherwise("string")
    )


def field_columns(
    parsed_col: str, names: tuple[str, ...], flat_col: str | None = None
) -> list[Column]:
    """Return an aliased ``field_text`` column for each of ``names`` (simple identifiers only).

    If ``parsed_col`` is null, fall back to the ``parse_flat_fields`` in ``flat_col``, when given.
    Built as SQL so that each column takes one JVM call instead of dozens.
    """

    def build_column(name: str) -> Column:
        reversed_names = f"{parsed_col}.names_from_last"
        index = (
            f"size({reversed_names}) - int(array_position({reversed_names}, '{name}'))"
        )
        literal = f"get({parsed_col}.literals, {index})"
        decoded = f"get({parsed_col}.decoded, {index})"
        text = f"if({literal} != '', {literal}, {decoded})"
        if flat_col:
            text = f"if({parsed_col} IS NULL, {flat_col}.`{name}`, {text})"
        return expr(f"{text} AS `{name}`")

    return [build_column(name) for name in names]
