"""Test column expressions against Python's built-in parsers. The corrupted inputs are synthetic test data."""

import csv
import io
import json
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import parse_json

from menagerie.functions import csv_text, json_text, numbers, times, urls
from tests.support import at, collect_rows

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=8,
)


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(expression, values, value_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in values], f"value {value_type}"
        )
        return [result for (result,) in collect_rows(df.select(expression("value")))]

    return evaluate_expression


@pytest.fixture(scope="module")
def expect(evaluate):
    def assert_results(expression, expected_by_input, value_type="string"):
        assert (
            dict(
                zip(
                    expected_by_input,
                    evaluate(expression, expected_by_input, value_type),
                )
            )
            == expected_by_input
        )

    return assert_results


def is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_is_json_object_accepts_only_a_single_valid_object(expect):
    valid = [
        "{}",
        ' \n{"a": 1}\r\n\t',
        '{"a": 1, "a": 2}',
        '{"end_mark": "x"}',
        '{"a": 1e999}',
        '{"a": "\\ud800"}',
    ]
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '"{}"',
        "{}{}",
        "{},{}",
        "{}]",
        "{}] {}",
        '{}, {"end_mark": 1}',
        "\f{}",
    ]
    invalid += [
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": [1 2]}',
        '{"a": 1,}',
        '{"a": "\n"}',
        "{/**/}",
    ]
    expect(
        json_text.is_json_object,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


@given(
    st.lists(
        st.dictionaries(st.text(), JSON_VALUES, min_size=1), min_size=5, max_size=10
    )
)
def test_is_json_object_matches_python_on_corrupted_bodies(evaluate, documents):
    texts = [json.dumps(document) for document in documents]
    bodies = [
        variant
        for text in texts
        for position in range(len(text))
        for variant in make_corrupted_variants(text, position)
    ]
    assert evaluate(json_text.is_json_object, bodies) == list(map(is_object, bodies))


def make_corrupted_variants(text, position):
    return text[: position + 1], text[:position] + text[position + 1 :]


def test_duplicate_key_does_not_affect_other_fields(evaluate):
    def parse_body(body):
        return json_text.parse_object(
            body, "struct<items:array<struct<name:string,inner:struct<name:string>>>>"
        )

    texts = [
        '{"name": "text, not an object"}',
        ' [{"name": "x"}]',
        "\n{",
        "\uffff",
        "é",
        "",
    ]
    elements = [{"name": "a"}, 5, None, [], {"name": 5, "inner": 1}, *texts]
    elements += [
        {"name": text, "inner": inner}
        for text in texts
        for inner in (text, {"name": text})
    ]
    bodies = [
        json.dumps({"items": items}, ensure_ascii=ascii_only)
        for items in (elements, *texts, {})
        for ascii_only in (0, 1)
    ]
    expected = evaluate(parse_body, bodies)
    assert len(expected[0]["items"]) == len(elements)
    assert (
        evaluate(parse_body, ['{"x": 1, "x": 2, ' + body[1:] for body in bodies])
        == expected
    )


def test_body_exceeding_max_depth_is_malformed(evaluate):
    bodies = [
        '{"a":' * depth + "1" + "}" * depth
        for depth in (json_text.MAX_DEPTH, json_text.MAX_DEPTH + 1)
    ]
    assert evaluate(json_text.is_json_object, bodies) == [True, False]


def test_schema_mismatch_in_one_element_does_not_affect_others(expect):
    def extract_names(body):
        return json_text.parse_object(body, "struct<items:array<struct<name:string>>>")[
            "items"
        ]["name"]

    expect(
        extract_names,
        {
            '{"items": [{"name": "\\u00e9"}, 7, null, {}, [], {"name": 5}]}': [
                "é",
                None,
                None,
                None,
                None,
                "5",
            ],
            '{"id": 1, "id": 2, "items": [{"name": "a"}]}': ["a"],
            '{"items": []}': [],
            '{"items": {"name": "a"}}': None,
            '{"items": [{"name": "a"}]} and more}': None,
        },
    )


def test_extract_integer_field_requires_64_bit_integer_literal(expect):
    counts = {"8": 8, "-1": -1, str(2**63 - 1): 2**63 - 1} | dict.fromkeys(
        ['"8"', "8.0", "8e0", "true", str(2**63)]
    )
    bodies = {f'{{"count": {text}}}': count for text, count in counts.items()}
    expect(
        lambda body: json_text.extract_integer_field(body, "count"),
        bodies | {'{"a": 1, "a": 1, "count": 3}': 3},
    )


def test_quoting_numbers_preserves_original_formatting(expect):
    def extract_power(body):
        return json_text.parse_object(
            json_text.quote_numbers_under_key(body, "power"), "struct<power:string>"
        )["power"]

    valid = {
        f'{{"power" : {text}}}': text
        for text in ("45", "45.50", "-0", "1E+2", "9" * 40)
    }
    malformed = dict.fromkeys(['{"power": 045}', '{"power": 1.2.3}', '{"power": 1.}'])
    expect(extract_power, valid | malformed | {'{"p\\u006Fwer": 1.0}': "1.0"})
    expect(
        json_text.quote_numbers,
        {'{"a1": [-1.50, "2 \\" 3", 4e1]}': '{"a1": ["-1.50", "2 \\" 3", "4e1"]}'},
    )


def test_json_types(expect):
    types = {
        "{}": "object",
        "[1]": "array",
        '"1"': "string",
        "1.5": "number",
        "false": "boolean",
        "null": "null",
    }
    expect(lambda text: json_text.json_type(parse_json(text)), types)


@given(
    st.lists(
        st.decimals(-(10**14), 10**14, places=2) | st.decimals(-9, 9, places=1),
        min_size=50,
    )
)
def test_whole_number_rounds_half_away_from_zero(evaluate, values):
    expected = [int(value.quantize(Decimal(1), ROUND_HALF_UP)) for value in values]
    assert (
        evaluate(numbers.whole_number, [f"{value:f}" for value in values]) == expected
    )


def test_whole_number_accepts_only_plain_decimals(expect):
    invalid = [
        None,
        "",
        "45pt",
        "4e1",
        ".5",
        "5.",
        "\t45",
        "45\n",
        "٤٥",
        "1" * 16,
        "NaN",
    ]
    expect(
        numbers.whole_number,
        {" +045 ": 45, "0.4" + "9" * 50: 0, "9" * 15 + ".5": 10**15}
        | dict.fromkeys(invalid),
    )


def test_data_lines_skips_header_even_if_blank(expect):
    expected_lines = {
        "\na": ["a"],
        "h\r\na\r\n \r\n\t\r\n": ["a", "\t"],
        "h\na\rb\nc\r": ["a\rb", "c\r"],
    }
    expect(csv_text.data_lines, expected_lines | {None: [], "": [], "h": []})


@given(
    st.lists(
        st.lists(st.text(' ,"a\\é', max_size=5), min_size=2, max_size=4), min_size=30
    )
)
def test_quoted_fields_round_trips_csv_writer_output(evaluate, records):
    text = io.StringIO()
    csv.writer(text).writerows(records)
    assert evaluate(csv_text.quoted_fields, text.getvalue().splitlines()) == records


def test_extracts_url_components(expect):
    expect(
        urls.url_id, {"h/s/25/": "25", "h/s/25": "s", "/": "", "h": None, None: None}
    )
    expect(
        urls.url_resource,
        {
            "h/api/move/1/": "move",
            "h/api/type?limit=2": "type",
            "h/api/": "",
            "h/v2/move": None,
        },
    )
    expect(
        urls.url_host,
        {"https://me@Tiny.example:8/api": "tiny.example:8", "api/move": ""},
    )


def test_intervals_and_dates_use_utc(expect):
    before_midnight = at(microseconds=-1)
    expect(
        times.interval_start,
        {at(minutes=5): at(minutes=5), before_midnight: at(minutes=-5)},
        "timestamp",
    )
    timestamps = [at(), before_midnight, at(days=-20_000, hours=1)]
    expect(
        times.utc_date,
        {timestamp: timestamp.date() for timestamp in timestamps},
        "timestamp",
    )
