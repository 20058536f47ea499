"""Validate and split JSON of any depth in the JVM, using a tokenizer and a stack of parser states.

This is exact but slow, so ``json_text`` uses it only as a fallback when its regexes are not enough.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    concat,
    concat_ws,
    expr,
    from_json,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NEXT_TOKEN = rf"\G(?:{_STRING}|{NUMBER}|true|false|null|[\[\]{{}}:,])[ \t\r\n]*+"

# The stack has one state letter per open bracket, innermost first, encoding what is expected next:
#   in an array:   a  a value or ]    v  a value    A  a comma or ]
#   in an object:  o  a key or }      n  a key      c  a colon    w  a value
#                  O  a comma or }
#   top level:     s  the root value  S  end of input
# A transition replaces the top state based on the token's first character. A missing transition
# means the JSON is invalid.
_VALUE_START_STATES = {"[": "a", "{": "o"} | dict.fromkeys('"-0123456789tfn', "")
_STATE_AFTER_VALUE = {"s": "S", "a": "A", "v": "A", "w": "O"}
_TRANSITIONS = {
    **{
        state + first_char: pushed_state + next_state
        for state, next_state in _STATE_AFTER_VALUE.items()
        for first_char, pushed_state in _VALUE_START_STATES.items()
    },
    **{"a]": "", "A]": "", "A,": "v"},
    **{'o"': "c", 'n"': "c", "c:": "w", "O,": "n", "o}": "", "O}": ""},
}


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def split_top_level(text: Column, bracket: str) -> Column:
    """Split JSON into the raw text of its array elements, or its alternating keys and values.

    Returns null unless ``text`` is exactly one valid JSON value that opens with ``bracket``.
    """
    trimmed = _trim(text)
    return when(
        trimmed.startswith(bracket), let(trimmed.cast("binary"), _split_at_delimiters)
    )


def _trim(text: Column) -> Column:
    return btrim(text, lit(" \t\r\n"))


def _split_at_delimiters(json_bytes: Column) -> Column:
    """Scan the tokens and split at the byte offset of each top-level comma and colon."""
    num_bytes = octet_length(json_bytes)

    def slice_part(start: Column, end: Column) -> Column:
        return _trim(json_bytes.substr(start + 2, end - start - 1).cast("string"))

    def finish(acc: Column) -> Column:
        delimiter_offsets = split(concat_ws(" ", acc["cuts"], num_bytes - 1), " ").cast(
            "array<int>"
        )
        parts = let(
            delimiter_offsets,
            lambda offsets: zip_with(
                offsets, F.slice(offsets, 2, size(offsets)), slice_part
            ),
        )
        is_valid = (acc["stack"] == "S") & (acc["at"] == num_bytes)
        return when(is_valid, F.filter(parts, lambda part: part != ""))

    tokens = regexp_extract_all(json_bytes.cast("string"), lit(_NEXT_TOKEN), 0)
    initial_state = expr("struct('s' AS stack, 0 AS at, '0' AS cuts)")
    return aggregate(tokens, initial_state, _advance, finish)


def _advance(acc: Column, token: Column) -> Column:
    stack = acc["stack"]
    offset = acc["at"]
    delimiter_offsets = acc["cuts"]
    first_char = token.substr(1, 1)
    transitions = from_json(lit(json.dumps(_TRANSITIONS)), "map<string,string>")
    next_stack = concat(
        transitions[concat(stack.substr(1, 1), first_char)], substr(stack, lit(2))
    )
    is_top_level_delimiter = ((first_char == ",") | (first_char == ":")) & (
        octet_length(stack) == 2
    )
    return struct(
        next_stack.alias("stack"),
        (offset + octet_length(token)).alias("at"),
        when(is_top_level_delimiter, concat_ws(" ", delimiter_offsets, offset))
        .otherwise(delimiter_offsets)
        .alias("cuts"),
    )
