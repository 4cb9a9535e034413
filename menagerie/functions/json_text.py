"""Strict parsing of JSON response bodies.

Spark's JSON functions are lenient: they stop parsing after the first value, and some accept single quotes and ``NaN``.
These helpers add validation so that truncated responses and responses with trailing content are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    contains,
    create_map,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    rlike,
    schema_of_variant,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from menagerie.functions.binding import evaluate_once

# Placeholder schema for validating an object without extracting any fields.
ANY_OBJECT_SCHEMA = "struct<unused:boolean>"

MAX_DEPTH = 999

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Possessive quantifiers keep the regex engine from recursing on long strings.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_STRING_SENTINEL = "\uffff"
_OBJECT_PATTERN = r"(?s)\A\s*\{.*\}\s*\z"


def parse_object(body: Column | str, schema: str) -> Column:
    """Parse the body into a struct or map, returning null unless it is exactly one well-formed JSON object.

    A field or array element that does not match the schema becomes null without affecting other values. For
    duplicate keys, the last value is used. Spark's parser rejects more than ``MAX_DEPTH`` levels of nesting, so deeper
    bodies are treated as malformed.

    The body is wrapped in a two-element array whose second element is an end marker containing the body's hash. The
    parser reaches the marker only if the body terminates correctly, so a single pass both validates and parses it.
    """
    end_marker = xxhash64(body)
    wrapped = concat(
        lit("["), body, lit(',{"end_mark":'), end_marker.cast("string"), lit("}]")
    )

    def unwrap(parsed_array: Column) -> Column:
        has_end_marker = (
            try_variant_get(parsed_array, "$[1].end_mark", "bigint") == end_marker
        )
        return when(has_end_marker, try_variant_get(parsed_array, "$[0]", schema))

    # JSON allows duplicate keys, but variants do not. Fall back to a slower parser for the few rejected bodies.
    parsed_markers = from_json(
        wrapped, "array<struct<end_mark:bigint>>", _STRICT_JSON_OPTIONS
    )["end_mark"]
    fallback = when(
        get(parsed_markers, 1) == end_marker,
        _parse_nested_json(body, DataType.fromDDL(schema)),
    )
    parsed = coalesce(evaluate_once(try_parse_json(wrapped), unwrap), fallback)
    return when(rlike(body, lit(_OBJECT_PATTERN)), parsed)


def is_json_object(body: Column | str) -> Column:
    """Check whether the body is exactly one well-formed JSON object. Null input yields false."""
    return parse_object(body, ANY_OBJECT_SCHEMA).isNotNull()


def json_integer(value: Column | str) -> Column:
    """Extract a 64-bit integer literal from a variant. Anything else, including ``8.0`` and ``"8"``, yields null."""
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", "bigint")
    )


def extract_integer_field(body: Column | str, field_name: str) -> Column:
    """Extract a top-level field from a well-formed object, returning null unless it is a 64-bit JSON integer."""
    return evaluate_once(
        parse_object(body, f"struct<`{field_name}`:variant>")[field_name], json_integer
    )


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a variant: object, array, string, number, boolean or null."""
    scalar_types = create_map(
        *map(lit, ("STRING", "string", "BOOLEAN", "boolean", "VOID", "null"))
    )
    # Detect objects and arrays with a cast, because schema inference would traverse all of their contents.
    return (
        when(try_variant_get(value, "$", ANY_OBJECT_SCHEMA).isNotNull(), "object")
        .when(
            try_variant_get(value, "$", f"array<{ANY_OBJECT_SCHEMA}>").isNotNull(),
            "array",
        )
        .otherwise(
            coalesce(
                try_element_at(scalar_types, schema_of_variant(value)), lit("number")
            )
        )
    )


def quote_numbers(body: Column | str) -> Column:
    """Quote all numeric literals in well-formed JSON.

    This preserves their formatting: parsing would otherwise normalize ``45.50`` to ``45.5`` and ``1e2`` to ``100.0``.
    """
    return regexp_replace(
        body, rf'(\G(?:[^"0-9-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})', '$1"$2"'
    )


def quote_numbers_under_key(body: Column | str, key: str) -> Column:
    """Quote the numeric value of every field named ``key``. Malformed JSON remains malformed."""
    return _search_after_key(
        body,
        key,
        lambda prefix: regexp_replace(
            body, f"{prefix}({_NUMBER_PATTERN})", f'"{key}":"$1"'
        ),
    )


def extract_strings_under_key(body: Column | str, key: str) -> Column:
    """Extract the decoded string value of every field named ``key`` in well-formed JSON, at any depth."""
    literals = _search_after_key(
        body,
        key,
        lambda prefix: regexp_extract_all(body, lit(f"{prefix}({_STRING_PATTERN})"), 1),
    )
    return from_json(
        concat(lit("["), array_join(literals, ","), lit("]")), "array<string>"
    )


def _parse_nested_json(body: Column | str, data_type: DataType) -> Column:
    """Apply ``from_json`` one level at a time, since in a single pass one mismatched element nulls its entire array.

    Nested values are passed down as text, so strings that could be mistaken for an object or array are first
    prefixed with a sentinel.
    """
    if not isinstance(data_type, StructType) or not any(
        _is_nested(field.dataType) for field in data_type
    ):
        return from_json(body, data_type, _STRICT_JSON_OPTIONS)
    ambiguous_pattern = rf'(?="[\[{{ \\{_STRING_SENTINEL}])(?!{_STRING_PATTERN}\s*+:)'
    prefix_pattern = rf'\G(?:[^"]++|(?!{ambiguous_pattern}){_STRING_PATTERN})*+'
    escaped_body = regexp_replace(
        body, rf'({prefix_pattern}")({_STRING_PATTERN[1:]})', f"$1{_STRING_SENTINEL}$2"
    )
    return evaluate_once(escaped_body, lambda text: _parse_json_level(text, data_type))


def _parse_json_level(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return transform(
            from_json(text, "array<string>"),
            lambda element: _parse_json_level(element, data_type.elementType),
        )
    if not isinstance(data_type, StructType):
        return (
            regexp_replace(text, rf"\A{_STRING_SENTINEL}", "")
            if data_type == StringType()
            else text
        )

    def parse_fields(fields: Column) -> Column:
        return struct(
            *(
                _parse_json_level(fields[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
        )

    shallow_fields = [
        StructField(field.name, StringType()) if _is_nested(field.dataType) else field
        for field in data_type
    ]
    return when(
        text.rlike(r"\A\s*\{"),
        evaluate_once(from_json(text, StructType(shallow_fields)), parse_fields),
    )


def _is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, (ArrayType, StructType))


def _search_after_key(
    body: Column | str, key: str, search: Callable[[str], Column]
) -> Column:
    """Call ``search`` with a regex prefix that matches an object key and its colon.

    Any character in a key may be Unicode-escaped. Bodies with no such escapes use a much faster literal pattern.
    """
    unicode_key_pattern = "".join(
        rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in key
    )
    literal_key = f'"{re.escape(key)}"'
    unicode_result = search(rf'"(?<!\\"){unicode_key_pattern}"\s*+:\s*+')
    return when(contains(body, lit("\\u")), unicode_result).otherwise(
        search(rf"{literal_key}(?<!\\{literal_key})\s*+:\s*+")
    )
