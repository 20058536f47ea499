"""Tests for column expressions, using Python's JSON, CSV and Unicode modules as references.

All malformed JSON and CSV inputs are synthetic.
"""

import csv
import io
import json
import random
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    isnotnull,
    isnull,
    lit,
    transform,
)

from hopstrata.functions import geo, json_text, text
from hopstrata.functions.csv_text import split_csv_rows, parse_csv_values
from hopstrata.functions.json_text import (
    split_array_objects,
    field_names,
    field_text,
    field_type,
    minify,
    object_count,
    object_keys,
    to_single_line,
)
from hopstrata.session import create_local_dataframe
from hopstrata.sources.records import PARSED, parse_fields, parse_records, with_fields
from tests.support import collect_tuples

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)

edge_case_text = st.text(
    st.sampled_from('ab1 ,:"\\/[]{}\n\r\t\x00é🍺\N{LINE SEPARATOR}'), max_size=8
)
json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | edge_case_text,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(edge_case_text, children, max_size=3),
    max_leaves=5,
)
json_objects = st.dictionaries(edge_case_text, json_values, max_size=4)


def apply(spark, column_fn, texts):
    df = create_local_dataframe(spark, [(value,) for value in texts], "text string")
    return [value for (value,) in collect_tuples(df.select(column_fn(col("text"))))]


def records(spark, texts):
    return create_local_dataframe(spark, [(value,) for value in texts], "record string")


def test_array_parsing_requires_well_formed_array_of_objects(spark):
    valid = {"[]": 0, " [\n] ": 0, "[{}]": 1, '[{"a":1,"a":2}, {"b":[null]}]\n': 2}
    invalid = [
        *(
            None,
            "",
            "null",
            "{}",
            "[1]",
            '["{}"]',
            '[""]',
            "[null]",
            "[[]]",
            "[{},null]",
        ),
        *("[{}", '[{"a":1},{"b', "[{}] x", "[{}][{}]", "[{}],[{}]", "[{}]]", "[{},]"),
        *(
            "[{'a':1}]",
            "[{a:1}]",
            '[{"a":NaN}]',
            '[{"a":01}]',
            '[{"a":1.}]',
            '[{"a":+1}]',
        ),
        *('[{"a":"\n"}]', r'[{"a":"\x"}]', "[{}/**/]", "\N{BYTE ORDER MARK}[]"),
    ]
    assert apply(spark, object_count, valid) == list(valid.values())
    assert apply(spark, object_count, invalid) == [None] * len(invalid)
    assert apply(spark, split_array_objects, invalid) == [None] * len(invalid)


def test_record_parsing_requires_single_well_formed_object(spark):
    invalid = [
        *(None, "", "null", "7", '"x"', "[{}]"),
        *("{},{}", "{} x", '{"a":1', "{'a':1}", "{}],[{}"),
    ]
    is_parsed_df = parse_records(records(spark, [*invalid, " {} "])).select(
        isnotnull(PARSED)
    )
    assert collect_tuples(is_parsed_df) == [(False,)] * len(invalid) + [(True,)]


def test_field_values_preserve_source_text(spark):
    literals = [
        "1.50",
        "-0",
        "1E3",
        "1e400",
        "0.1234567890123456789012",
        "true",
        '[1, {"a": 2.0}]',
    ]
    texts = [f'{{"x": {{"v": 9}}, "v" : {value} , "V": 8}}' for value in literals]
    assert collect_tuples(with_fields(records(spark, texts), ("v",))) == [
        (value,) for value in literals
    ]


def test_strings_are_decoded_and_duplicate_keys_use_last_value(spark):
    texts = [
        r'{"v":"0\n\"7\""}',
        '{"v":""}',
        '{"v":"null"}',
        '{"v":null}',
        "{}",
        '{"v":1,"v":2.0}',
    ]
    expected = ['0\n"7"', "", "null", None, None, "2.0"]
    assert collect_tuples(with_fields(records(spark, texts), ("v",))) == [
        (value,) for value in expected
    ]


def test_large_and_deeply_nested_records_are_not_truncated(spark):
    depth = 37
    nested_record = {"x": json.loads("[" * depth + "]" * depth), "id": "deep"}
    large_record = {"id": '\\"é' * 100_000, "list": list(range(50_000))}
    arrays = [
        [nested_record, {"id": "after"}],
        [large_record],
        [{"id": "many"}] * 20_000,
    ]
    split_arrays = apply(spark, split_array_objects, map(json.dumps, arrays))
    assert [list(map(json.loads, elements)) for elements in split_arrays] == arrays
    ids_df = with_fields(
        records(spark, map(json.dumps, (nested_record, large_record))), ("id",)
    )
    assert collect_tuples(ids_df) == [("deep",), (large_record["id"],)]


@pytest.mark.parametrize(
    "awkward",
    ["[" * 200 + "1.50" + "]" * 200, '{"k":' * 1200 + "1e3" + "}" * 1200, "9" * 1200],
    ids=["200 levels", "1200 levels", "1200 digits"],
)
def test_records_with_extreme_values_preserve_source_text_and_types(spark, awkward):
    literals = {"a": "1.50", "b": "1e3", "c": "-12.3400000000000000001", "d": "true"}
    common_fields = ", ".join(f'"{name}": {value}' for name, value in literals.items())
    common_fields += r', "e": "[a\n", "f": null'
    elements = [
        f"{{{common_fields}}}",
        f'{{"x" : {awkward} , {common_fields}}}',
        f"{{{common_fields}}}",
    ]
    page = "[\n" + " ,\n".join(elements) + "\n]\n"
    assert apply(spark, object_count, [page]) == [3]
    assert apply(spark, split_array_objects, [page]) == [elements]
    assert apply(spark, lambda c: split_array_objects(c, checked=True), [page]) == [
        elements
    ]
    assert set(apply(spark, object_keys, elements)[1]) == set("xabcdef")

    values = collect_tuples(with_fields(records(spark, elements), tuple("xabcdef")))
    assert values == [
        (x, *literals.values(), "[a\n", None) for x in (None, awkward, None)
    ]
    types_df = parse_records(records(spark, elements)).select(
        [field_type(col(PARSED), n) for n in "adef"]
    )
    assert collect_tuples(types_df) == [("number", "boolean", "string", "null")] * 3


def test_input_cannot_spoof_end_sentinel(spark):
    spoofed_json = f'[{{}}],[{{"end_of_text":{json_text._END_SENTINEL}}}]] junk'
    valid_json = f'[{{"end_of_text":{json_text._END_SENTINEL}}}, {{"end_of_text":"x"}}]'
    assert apply(spark, object_count, [spoofed_json, valid_json]) == [None, 2]
    parsed_df = parse_records(records(spark, ['{"a":1},{}] junk', "{},{}] }"]))
    assert collect_tuples(parsed_df.select(PARSED)) == [(None,)] * 2


@pytest.mark.parametrize("depth", [0, 40])
def test_fuzzed_json_validation_matches_python_parser(spark, depth):
    rng = random.Random(depth)
    nested = "[" * depth + '{"k":[]}' + "]" * depth
    valid_json = (
        f'{{"a":-1.5e3,"b":{nested},"c":"x\\"y\\u00e9","d":[true,null],"e":{{}}}}'
    )

    def mutate(source):
        pos = rng.choice(
            [
                rng.randrange(len(source)),
                rng.randrange(14),
                len(source) - rng.randrange(45),
            ]
        )
        return (
            source[:pos]
            + rng.choice(["", *'[]{}:,"\\0-e. tx'])
            + source[pos + rng.randrange(2) :]
        )

    def try_parse(source):
        try:
            return json.loads(source)
        except ValueError:
            return None

    objects = [mutate(valid_json) for _ in range(1500)]
    sizes_df = parse_records(records(spark, objects)).select(
        array_size(field_names(col(PARSED)))
    )
    assert collect_tuples(sizes_df) == [
        (len(v) if isinstance(v, dict) else None,) for v in map(try_parse, objects)
    ]

    arrays = [mutate(f"[{valid_json},{{}}]") for _ in range(1500)]
    expected = [
        v if v and all(isinstance(e, dict) for e in v) else None
        for v in map(try_parse, arrays)
    ]
    assert [
        v and list(map(try_parse, v)) for v in apply(spark, split_array_objects, arrays)
    ] == expected
    assert apply(spark, object_count, arrays) == [v and len(v) for v in expected]


@few_examples
@given(st.lists(json_objects, min_size=10, max_size=20), st.booleans())
def test_array_round_trips_through_json_lines(spark, objects, ensure_ascii):
    content = json.dumps(objects, indent=4, ensure_ascii=ensure_ascii)
    (lines,) = apply(
        spark, lambda c: transform(split_array_objects(c), to_single_line), [content]
    )
    assert [json.loads(line) for line in lines] == objects
    assert not any("\n" in line for line in lines)
    minified = json.dumps(objects, separators=(",", ":"), ensure_ascii=ensure_ascii)
    assert apply(spark, minify, [content]) == [minified]


@few_examples
@given(st.lists(json_objects, min_size=10, max_size=20))
def test_field_type_and_text_match_source(spark, objects):
    json_types = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    parsed_col = col(PARSED)
    fields_col = transform(
        field_names(parsed_col),
        lambda n: array(n, field_type(parsed_col, n), field_text(parsed_col, n)),
    )
    rows = collect_tuples(
        parse_records(records(spark, map(json.dumps, objects))).select(fields_col)
    )
    for (actual,), source in zip(rows, objects, strict=True):
        assert sorted(name for name, _, _ in actual) == sorted(source)
        for name, json_type, value_text in actual:
            assert json_type == json_types.get(type(source[name]), "number")
            is_decoded = json_type in ("string", "null")
            assert value_text == (
                source[name] if is_decoded else json.dumps(source[name])
            )


@few_examples
@given(
    st.lists(
        st.lists(edge_case_text, min_size=1, max_size=4), min_size=10, max_size=20
    ),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_csv_round_trips(spark, rows, line_terminator, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
        [[], *rows, []]
    )
    contents = [
        "\N{BYTE ORDER MARK}" + buffer.getvalue(),
        buffer.getvalue().rstrip("\r\n"),
    ]
    expected = [[value or None for value in row] for row in rows]
    assert (
        apply(spark, lambda c: transform(split_csv_rows(c), parse_csv_values), contents)
        == [expected] * 2
    )


def test_unmatched_csv_quote_does_not_affect_other_rows(spark):
    (rows,) = apply(
        spark,
        lambda c: transform(split_csv_rows(c), parse_csv_values),
        ['5" tap,a\n \nb,"c'],
    )
    assert rows == [['5" tap', "a"], [" "], ["b", '"c']]


@pytest.mark.parametrize("form", ["NFC", "NFD"])
def test_unicode_normalization(spark, form):
    values = [
        "",
        "plain",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{ANGSTROM SIGN}",
        "한",
        "ガ",
    ]
    expected = [unicodedata.normalize(form, value) for value in values] + [None]
    assert (
        apply(spark, lambda c: text.normalize_unicode(c, form), [*values, None])
        == expected
    )


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.phone_key,
            {"(055) 5-010": "0555010", "555010": None, "0" * 7: None, "٥" * 8: None},
        ),
        (text.match_key, {" Ab C ": "ab c", "  ": None, "\tA": "\ta", None: None}),
        (text.unaccented_key, {" São ": "sao", "MØ": "mø", "İl": "il"}),
        (
            text.extract_host,
            {"HTTP://www.A.b:1/": "a.b", "www.x": None, "a_b.c": None, "a.b\n": None},
        ),
        (
            geo.parse_decimal,
            {"-01.50": -1.5, "1.": None, ".5": None, "1\n": None, "1d": None},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_value_normalization(spark, function, cases):
    assert dict(zip(cases, apply(spark, function, cases), strict=True)) == cases


def test_distance_handles_antimeridian_and_antipodal_points(spark):
    def distance(*coordinates):
        return geo.distance_km(*map(lit, coordinates))

    distances = (
        distance(179.5, 0, -179.5, 0),
        distance(10, 20, -170, -20),
        distance(1, 2, 1, 2),
    )
    assert collect_tuples(spark.range(1).select(*distances)) == [
        pytest.approx((111.19493, 20015.087, 0))
    ]


def test_flat_records_skip_general_parser(spark):
    flat = [
        '{"v":1.50,"at":"08:59:59"}',
        ' { "v" : -0 , "w" : true } ',
        '{"v":null}',
        "{}",
    ]
    fallback = ['{"v":[1.50]}', '{"v": {}}', '{"v":"open: 1.50, late"}', '{"v":"a:["}']
    is_skipped_df = parse_fields(records(spark, flat + fallback), ["v"]).select(
        isnull(PARSED)
    )
    assert collect_tuples(is_skipped_df) == [(True,)] * len(flat) + [(False,)] * len(
        fallback
    )


def test_flat_and_general_parsers_agree_on_fuzzed_records(spark):
    rng, names = random.Random(0), tuple("abcdef")
    valid_json = '{"a":-1.50e3, "b":"x\\"y\\u00e9","c":null,"d":true,"e":"k:1 ,","f" : 0,"a":10.0}'
    texts = [
        None,
        "",
        "null",
        "7",
        '{},{"__":1}]} x',
        '{}],"records":[{}',
        '{"a":"x\n,"b":"y"}',
    ]
    for source in (valid_json, valid_json.replace("k:1", "k")) * 1500:
        pos = rng.randrange(len(source))
        replacement = rng.choice(["", *'{}[]",:\\ \n01.e-'])
        texts.append(source[:pos] + replacement + source[pos + rng.randrange(3) :])
    df = records(spark, texts)
    general_df = parse_records(df).select(
        [field_text(col(PARSED), name) for name in names]
    )
    assert collect_tuples(with_fields(df, names)) == collect_tuples(general_df)
