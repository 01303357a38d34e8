"""Strict JSON parsing built on `from_json`.

By default, `from_json` ignores trailing content after the first value, accepts single quotes, and
reformats numbers parsed into string fields (2e3 becomes '2000.0'). Each of these would let a
malformed message pass as valid, so the functions here guard against them.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    from_json,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    schema_of_variant,
    transform,
    try_validate_utf8,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from trendweir.schemas import TEXT, struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# Unicode noncharacters are reserved for internal use and do not occur in interchanged text.
_NUMBER_SENTINEL = "\ufdd0\ufdd1"

# Numeric literals that do not round-trip through a double: fractions, exponents and negative zero.
# `_NEXT_INEXACT_NUMBER_PATTERN` skips strings, whose content may look like such a number.
_INEXACT_NUMBER_PATTERN = r"(?:-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|-0)(?=\s*+[,}\]])"
_VALUE_PREFIX_PATTERN = r"[:,\[]\s*+"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_INEXACT_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^":,\[]++|{_VALUE_PREFIX_PATTERN}(?!{_INEXACT_NUMBER_PATTERN}))*+{_VALUE_PREFIX_PATTERN})({_INEXACT_NUMBER_PATTERN})'

# Matches the start of a string field holding such a number after `from_json` has reformatted it.
_REFORMATTED_NUMBER_PATTERN = r'\A(?:-?[0-9]++\.|0\z|"-?Infinity)'


def payload_text(payload: Column) -> Column:
    """Decode a message payload to a string, or return null if it is not valid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def parse_message(text: Column, schema: StructType) -> Column:
    """Parse exactly one JSON object into a struct of string fields, or return null.

    Keys are case-sensitive, missing keys produce null fields and extra keys are ignored. Numbers
    keep their original formatting.
    """
    return _parse_preserving_number_format(_parse_single_value, text, schema)


def parse_record(record: Column, schema: StructType) -> Column:
    """Parse a JSON object known to be well formed. A type mismatch nulls only that field."""
    return _parse_preserving_number_format(from_json, record, schema)


def array_objects(text: Column) -> Column:
    """Split a JSON array into elements, or return null unless the text is exactly one array.

    Objects are returned as single-line JSON strings. All other elements become null, so that
    array positions are preserved.
    """
    quoted_text = when(
        _has_inexact_number(text), _quote_numbers(text, _NUMBER_SENTINEL)
    ).otherwise(text)

    def nullify_non_objects(elements: Column) -> Column:
        # Parsing strips the quotes from string elements, so one starting with a brace looks like
        # an object. To disambiguate, parse a copy in which such strings have a leading space.
        padded = regexp_replace(text, r'"(?=\{|\\u007[bB])', '" ')
        is_ambiguous = text.contains('"{') | text.contains(r'"\u007')
        padded_elements = when(is_ambiguous, from_json(padded, ArrayType(TEXT)))
        return zip_with(
            elements,
            padded_elements.otherwise(elements),
            lambda element, padded_element: when(
                padded_element.startswith("{"), _unquote_numbers(element)
            ),
        )

    return _evaluate_once(
        _parse_single_value(quoted_text, ArrayType(TEXT)), nullify_non_objects
    )


def field_types(text: Column) -> Column:
    """Return the distinct top-level (field_name, json_type) pairs of one JSON object, or null."""
    entries = map_entries(_parse_single_value(text, MapType(TEXT, VariantType())))
    return array_distinct(
        transform(
            entries,
            lambda entry: F.struct(
                entry["key"].alias("field_name"),
                _json_type(entry["value"]).alias("json_type"),
            ),
        )
    )


def _json_type(value: Column) -> Column:
    return _evaluate_once(
        schema_of_variant(value),
        lambda sql_type: when(sql_type == "STRING", "string")
        .when(sql_type.isNull() | (sql_type == "VOID"), "null")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type.startswith("ARRAY"), "array")
        .when(sql_type.startswith("OBJECT"), "object")
        .otherwise("number"),
    )


def _parse_single_value(text: Column, value_type: DataType) -> Column:
    """Parse a single JSON value, rejecting trailing content.

    The text is wrapped in an object that ends with a sentinel entry. The parser sees the sentinel
    as the second entry only if nothing follows the value.
    """
    wrapped = concat(
        lit('{"entries":{"value":'), text, lit(f',"{_NUMBER_SENTINEL}":null}}}}')
    )
    schema = struct(entries=MapType(TEXT, value_type), damaged=TEXT)

    def unwrap(parsed: Column) -> Column:
        has_expected_keys = map_keys(parsed["entries"]) == lit(
            ["value", _NUMBER_SENTINEL]
        )
        return when(
            parsed["damaged"].isNull() & has_expected_keys, parsed["entries"]["value"]
        )

    return _evaluate_once(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap)


def _parse_preserving_number_format(
    parse: Callable[[Column, StructType], Column], text: Column, schema: StructType
) -> Column:
    """Parse an object, reparsing with numbers quoted in the rare case that one was reformatted."""

    def reparse_if_needed(parsed: Column) -> Column:
        string_values = [
            parsed[field.name] for field in schema if field.dataType == TEXT
        ]
        maybe_reformatted = reduce(
            or_,
            (value.rlike(_REFORMATTED_NUMBER_PATTERN) for value in string_values),
            lit(False),
        )
        reparsed = parse(_quote_numbers(text), schema)
        needs_quotes = when(maybe_reformatted, _has_inexact_number(text))
        return when(needs_quotes, reparsed).otherwise(parsed)

    return _evaluate_once(parse(text, schema), reparse_if_needed)


def _has_inexact_number(text: Column) -> Column:
    return text.rlike(_VALUE_PREFIX_PATTERN + _INEXACT_NUMBER_PATTERN)


def _quote_numbers(text: Column, sentinel: str = "") -> Column:
    return regexp_replace(text, _NEXT_INEXACT_NUMBER_PATTERN, f'$1"{sentinel}$2"')


def _unquote_numbers(text: Column) -> Column:
    restored = regexp_replace(text, f'"{_NUMBER_SENTINEL}([^"]++)"', "$1")
    return when(text.contains(_NUMBER_SENTINEL), restored).otherwise(text)


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, no matter how often `func` references it."""
    return transform(array(expr), func)[0]
