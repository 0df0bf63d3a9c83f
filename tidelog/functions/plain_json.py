"""Regex-based fast path for reading simple JSON objects without a full parse.

Most producers write strings without escapes and integers without quotes. A single regex match
validates such an object, and fields can then be extracted by name, so a query only pays for the
fields it uses. Objects that don't match fall back to `json_values`.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_COLON, _COMMA = ": ?", ", ?"

STRING_PATTERN = r'"[^"\\\x00-\x1f]*"'

# Digit counts are limited so that a matching integer cannot overflow its type.
INTEGER_PATTERNS = {"int": r"-?(?:[1-9]\d{0,8}|0)", "bigint": r"-?(?:[1-9]\d{0,17}|0)"}

_SCALAR_PATTERN = (
    rf"(?:{STRING_PATTERN}|{INTEGER_PATTERNS['bigint']}(?:\.\d+)?|true|false|null)"
)
_ARRAY_PATTERN = rf"\[(?:{_SCALAR_PATTERN}(?:{_COMMA}{_SCALAR_PATTERN})*+)?\]"


def fixed_object_pattern(field_patterns: Mapping[str, str]) -> str:
    """Build a regex for an object with exactly these fields in order, each matching its pattern."""
    body = _COMMA.join(
        f'"{name}"{_COLON}{pattern}' for name, pattern in field_patterns.items()
    )
    return rf"\{{{body}\}}"


def is_fast_path_json(
    text: Column, fields: Mapping[str, str], maps: Mapping[str, str]
) -> Column:
    """Return whether the text is a single object that the extract functions below can read.

    Each of `fields` must be missing, null or match its pattern. Each of `maps` must be missing,
    null or an object whose values match its pattern. Other fields may be scalars, or arrays or maps
    of scalars. A known key may not be duplicated or nested in a map, so any occurrence of it is the
    top-level field.
    """
    unknown_key = f'(?!"(?:{"|".join([*fields, *maps])})"){STRING_PATTERN}{_COLON}'
    known_fields = {
        **fields,
        **{
            name: _object_pattern(unknown_key + pattern)
            for name, pattern in maps.items()
        },
    }
    # Each key sets its own empty capture group, which the negative lookahead uses to reject duplicates.
    alternatives = [
        rf'"{name}"(?!\{group})(){_COLON}(?:{pattern}|null)'
        for group, (name, pattern) in enumerate(known_fields.items(), start=1)
    ]
    alternatives.append(
        f"{unknown_key}(?:{_SCALAR_PATTERN}|{_ARRAY_PATTERN}|{_object_pattern(unknown_key + _SCALAR_PATTERN)})"
    )
    is_object = text.rlike(rf"\A{_object_pattern('|'.join(alternatives))}\z")
    return F.coalesce(is_object & F.is_valid_utf8(text), F.lit(False))


def extract_string_field(text: Column, name: str) -> Column:
    """Extract a string field; null if it is null or missing."""
    return _extract_field(text, name, '"([^"]*)')


def extract_integer_field(text: Column, name: str) -> Column:
    """Extract an integer field; 0 if it is null or missing."""
    return F.coalesce(
        _extract_field(text, name, r"(-?\d+)").try_cast("bigint"), F.lit(0)
    )


def extract_nested_field(text: Column, name: str, schema: str) -> Column:
    """Extract a nested object as a struct or map; null if it is null or missing."""
    return F.from_json(_extract_field(text, name, r"(\{(?s:.*))"), schema)


def _extract_field(text: Column, name: str, value_pattern: str) -> Column:
    """Return the group that `value_pattern` captures at a field's value; null if no match."""
    return F.get(
        F.regexp_extract_all(text, F.lit(f'"{name}"{_COLON}{value_pattern}')), 0
    )


def _object_pattern(field_pattern: str) -> str:
    """Build a regex for an object with zero or more fields matching `field_pattern`."""
    return rf'\{{(?:(?:{field_pattern})(?:{_COMMA}(?=")|(?=\}})))*+\}}'
