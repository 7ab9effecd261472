"""Strict, lossless JSON parsing on top of Spark's JSON parser.

By default, `from_json` accepts single quotes and NaN, ignores content after the first value,
reformats numbers (`1.50` becomes `1.5`) and escapes characters above U+FFFF in nested values.
These expressions work around those behaviors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    decode,
    exists,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    split,
    substring,
    to_json,
    transform,
    unhex,
    when,
)

# Arbitrary markers chosen not to collide with real document content.
_SENTINEL = "casemart_7d41c9e2b0a65f38"
_LITERAL = f"{_SENTINEL}_literal_"
_PAIR = f"{_SENTINEL}_pair_"
_SENTINEL_OBJECT = f'{{"{_SENTINEL}":true}}'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?\d[-+.eE\d]*+"
# Decimals whose text survives a round trip through a double.
_PLAIN_DECIMAL = r"-?(?!0\.000)\d{1,7}\.(?:\d{0,7}[1-9]|0)"
_END_OF_VALUE = r"\s*+[,\]}]"


def _parse_with_sentinel(text: Column, element_type: str) -> Column:
    """Parse the text as an array element followed by a sentinel, so trailing content can be detected."""
    wrapped = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{_SENTINEL_OBJECT}]}}"))
    return from_json(
        wrapped,
        f"{_SENTINEL} array<{element_type}>, rejected string",
        _STRICT_JSON_OPTIONS,
    )


def _get_sentinel_value(parsed: Column) -> Column:
    is_valid = parsed["rejected"].isNull() & (size(parsed[_SENTINEL]) == 2)
    return when(is_valid, get(parsed[_SENTINEL], 1))


def parse_object(text: Column, member_schema: str) -> Column:
    """Parse a JSON object with the given member schema (`name: type, ...`); see `get_parsed_member`."""
    return _parse_with_sentinel(text, f"struct<{member_schema}, {_SENTINEL}: boolean>")


def get_parsed_member(parsed: Column, name: str) -> Column:
    """Return a member of a `parse_object` result; null unless the text was exactly one object matching the schema."""
    return when(_get_sentinel_value(parsed)[_SENTINEL], get(parsed[_SENTINEL], 0)[name])


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON value of any type."""
    return exists(
        array(_parse_with_sentinel(text, "string")),
        lambda parsed: _get_sentinel_value(parsed).eqNullSafe(_SENTINEL_OBJECT),
    )


def is_blank(text: Column) -> Column:
    """Check whether the text contains only spaces, tabs and line breaks. Returns null for null input."""
    return ~text.rlike(r"[^ \t\r\n]")


def has_lossy_number(text: Column) -> Column:
    """Check whether JSON text may contain a number that the parser would reformat."""
    non_integer_pattern = r"(?:-0|-?\d++[.eE][-+.eE\d]*+)"
    return text.rlike(
        rf"[:,\[]\s*+(?={non_integer_pattern}{_END_OF_VALUE})(?!{_PLAIN_DECIMAL}{_END_OF_VALUE})"
    )


def protect_numbers(text: Column) -> Column:
    """Convert each number in valid JSON text to a sentinel-prefixed string, so the parser preserves it."""
    return regexp_replace(
        text, rf'\G((?:[^-"\d]++|{_STRING})*+)({_NUMBER})', f'$1"{_SENTINEL}$2"'
    )


def restore_numbers(value: Column) -> Column:
    """Undo `protect_numbers` in a parsed value, which may be a single number or nested JSON text."""
    return regexp_replace(value, f'"?{_SENTINEL}({_NUMBER})"?', "$1")


def has_escaped_pair(value: Column) -> Column:
    """Check whether a parsed value may contain a character that the parser escaped as a surrogate pair."""
    return value.contains("\\uD")


def protect_backslashes(text: Column) -> Column:
    """Mark literal backslashes in JSON text to distinguish them from parser-generated escapes."""
    return regexp_replace(text, r"\\(?:\\|u005[cC])", f"$0{_LITERAL}")


def decode_surrogate_pairs(value: Column) -> Column:
    """Decode parser-escaped surrogate pairs in a parsed value and undo `protect_backslashes`."""
    parts = split(
        regexp_replace(value, r"\\u(D[89AB]..)\\u(D[C-F]..)", f"{_PAIR}$1$2{_PAIR}"),
        _PAIR,
    )
    decoded = transform(
        parts,
        lambda part, i: when(i % 2 == 1, decode(unhex(part), "UTF-16BE")).otherwise(
            part
        ),
    )
    return replace(array_join(decoded, ""), lit(_LITERAL))


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant (array, boolean, number, object or string), or null for JSON null."""
    first_char = substring(to_json(value), 1, 1)
    return (
        when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "{", "object")
        .when(schema_of_variant(value) == "STRING", "string")
        .when(first_char != "n", "number")
    )
