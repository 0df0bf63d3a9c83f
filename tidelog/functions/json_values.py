"""Strict JSON parsing that preserves each value's type and original text.

Producers send quoted integers and unquoted ids, so values are first parsed as strings (leaf
values). Used alone, `from_json` loses information in two ways: it normalizes numbers (1.50 becomes
1.5), and it returns the same text for an object and for a string that looks like one. The few
affected values are prefixed with a one-character marker before parsing, which the leaf conversion
functions below strip.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT_RECORD_FIELD = "_unparsed"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
}
_WHITESPACE = r"[ \t\r\n]*+"

_NUMBER_MARKER = "#"
_STRING_MARKER = "'"

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_EXPONENT = r"[eE][-+]?\d++"
_NON_CANONICAL_NUMBER = rf"-?(?:0|[1-9]\d*+)(?:\.\d++(?:{_EXPONENT})?|{_EXPONENT})|-0"
_AMBIGUOUS_STRING = rf'"[\[{{\\{_NUMBER_MARKER}{_STRING_MARKER}]'


def is_null(text: Column) -> Column:
    """Return whether the text is SQL null or the JSON literal `null`."""
    return text.isNull() | text.rlike(rf"\A{_WHITESPACE}null{_WHITESPACE}\z")


def only_objects(text: Column) -> Column:
    """Return the text if it starts like an object, else null. `from_json` also accepts arrays."""
    return F.when(text.rlike(rf"\A{_WHITESPACE}\{{"), text)


def mark_ambiguous_values(text: Column) -> Column:
    """Add a marker to values that `from_json` would parse lossily. Invalid JSON stays invalid."""
    strings_marked = F.regexp_replace(
        text,
        _value_prefix_pattern(_AMBIGUOUS_STRING) + f'"({_STRING_BODY})"',
        f'$1"{_STRING_MARKER}$2"',
    )
    all_marked = F.regexp_replace(
        strings_marked,
        _value_prefix_pattern(_NON_CANONICAL_NUMBER) + f"({_NON_CANONICAL_NUMBER})",
        f'$1"{_NUMBER_MARKER}$2"',
    )
    needs_marking = text.rlike(rf":(?>\s*)(?:{_AMBIGUOUS_STRING}|-0|(?>[-\d]+)[.eE])")
    return F.when(needs_marking, all_marked).otherwise(text)


def _value_prefix_pattern(value_start: str) -> str:
    """Build a regex that captures all text up to the next field value matching `value_start`.

    It resumes at the previous match and consumes whole strings, so it never ends inside one.
    """
    return rf'\G((?:[^":]++|"{_STRING_BODY}"|:(?!\s*+(?:{value_start})))*+:\s*+)(?={value_start})'


def parse_object(text: Column, members: str) -> Column:
    """Parse a JSON object into a struct with the DDL schema `members`, ignoring trailing text.

    Text that is malformed or doesn't match the schema is stored in `CORRUPT_RECORD_FIELD`.
    """
    return F.from_json(
        text, f"{members}, {CORRUPT_RECORD_FIELD} string", _STRICT_JSON_OPTIONS
    )


def is_container(leaf: Column) -> Column:
    """Return whether the leaf value was a JSON object or array."""
    return leaf.startswith("{") | leaf.startswith("[")


def as_string(leaf: Column) -> Column:
    """Return a string's content, or the original text of a number or boolean."""
    is_marked = leaf.startswith(_NUMBER_MARKER) | leaf.startswith(_STRING_MARKER)
    return F.when(is_marked, F.substr(leaf, F.lit(2))).otherwise(leaf)


def as_integer(leaf: Column) -> Column:
    """Convert a number (truncated toward zero) or a quoted integer to bigint; 0 if missing.

    Returns null for any other value, and on 64-bit overflow.
    """
    text = as_string(leaf)
    return (
        F.when(leaf.isNull(), 0)
        .when(
            leaf.startswith(_NUMBER_MARKER),
            _truncate_to_integer(F.substr(leaf, F.lit(2))),
        )
        .when(text.rlike(r"\A[-+]?\d+\z"), text.try_cast("bigint"))
    )


def _truncate_to_integer(number: Column) -> Column:
    """Return the integer part of a numeric string after applying its exponent, without rounding."""
    mantissa = F.regexp_extract(number, r"[\d.]+", 0)
    exponent = F.regexp_extract(number, r"[eE](.*)", 1).try_cast("int")
    point_position = F.length(F.substring_index(mantissa, ".", 1)) + exponent
    digits = F.rpad(F.translate(mantissa, ".", ""), point_position, "0")
    magnitude = F.abs(number.try_cast("double"))
    # The exponent is unbounded, so only expand numbers that are roughly within the bigint range.
    return (
        F.when(~number.rlike("[eE]"), F.substring_index(number, ".", 1))
        .when(magnitude < 0.5, "0")
        .when(
            magnitude < 1e19,
            F.concat(F.regexp_extract(number, "^-?", 0), F.lit("0"), digits),
        )
        .try_cast("bigint")
    )


def without_repeats(members: Column) -> Column:
    """Deduplicate a parsed map's keys, keeping the last entry. `from_json` retains duplicates."""
    reversed_keys = F.reverse(F.map_keys(members))
    last_entries = F.filter(
        F.reverse(F.map_entries(members)),
        lambda entry, index: F.array_position(reversed_keys, entry["key"]) == index + 1,
    )
    has_duplicates = F.array_size(F.array_distinct(F.map_keys(members))) < F.size(
        members
    )
    return F.when(
        has_duplicates, F.map_from_entries(F.reverse(last_entries))
    ).otherwise(members)
