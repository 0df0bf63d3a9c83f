"""Finding and replacing spans of personal data in a text, with built-in functions only.

A span has `start` and `end` (code points, the end left out), `kind`, `rank` (which orders spans
that start together), its `value`, and the `label` that replaces it.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidelog.functions.barriers import chain_transforms
from tidelog.llm.arrays import positions, cumulative_max, cumulative_sum

_SPAN_SCHEMA = (
    "struct<start int, rank int, end int, kind string, value string, label string>"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    in_range = F.forall(F.split(value, r"\."), lambda part: part.try_cast("int") <= 255)
    return F.coalesce(in_range, F.lit(False))


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add(total: Column, place: Column) -> Column:
            digit = F.substring(digits, -place - 1, F.lit(1)).cast("int") * (
                1 + place % 2
            )
            return total + F.when(digit > 9, digit - 9).otherwise(digit)

        total = F.aggregate(positions(F.length(digits)), F.lit(0), add)
        return F.when(F.length(digits).between(14, 19), total % 10 == 0).otherwise(
            False
        )

    return chain_transforms(_extract_digits(value), passes_luhn)


@dataclass(frozen=True)
class _IdentifierType:
    """A pattern, a character that every match has, a test of matches, and their plain form."""

    name: str
    pattern: str
    mark: str
    is_valid: Callable[[Column], Column]
    normalize: Callable[[Column], Column]


# The quantifiers are possessive, and matches start only where a run of their first characters does
# or where the last match ended. That finds what the plain patterns find, but takes neither
# quadratic time nor a deep stack on a long run of letters or digits.
_IDENTIFIER_TYPES = (
    _IdentifierType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
        F.lower,
    ),
    _IdentifierType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        ".",
        _is_ip_address,
        lambda value: value,
    ),
    _IdentifierType(
        "card", r"[0-9](?:[\x20-]?[0-9])++", "", _is_card_number, _extract_digits
    ),
    _IdentifierType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
        _extract_digits,
    ),
)
IDENTIFIER_KINDS = tuple(kind.name for kind in _IDENTIFIER_TYPES)


def empty_spans() -> Column:
    return F.array().cast(f"array<{_SPAN_SCHEMA}>")


def identifier_spans(text: Column) -> Column:
    """The sorted spans of e-mail addresses, IP addresses, card numbers and phone numbers.

    Each kind's matches are leftmost and don't overlap, and one that fails its test is dropped.
    Spans of different kinds may overlap. A null text has none.
    """

    def of_kind(rank: int, kind: _IdentifierType) -> Column:
        def label(value: Column) -> Column:
            return F.when(kind.is_valid(value), f"[{kind.name.upper()}]")

        found = find_pattern_spans(text, kind.pattern, kind.name, rank, label)
        return F.when(text.contains(kind.mark), found).otherwise(empty_spans())

    spans = F.sort_array(
        F.concat(*(of_kind(*ranked) for ranked in enumerate(_IDENTIFIER_TYPES)))
    )
    return F.when(text.rlike("[0-9@]"), spans).otherwise(empty_spans())


def entity_of(span: Column) -> Column:
    """A name for what an identifier's span stands for, the same however it is punctuated."""
    forms = (
        F.when(span["kind"] == kind.name, kind.normalize(span["value"]))
        for kind in _IDENTIFIER_TYPES
    )
    return F.concat_ws(":", span["kind"], F.coalesce(*forms))


def find_pattern_spans(
    text: Column, pattern: str, kind: str, rank: int, label: Callable[[Column], Column]
) -> Column:
    """Spans for those matches of a pattern that get a label. One pass of sums locates them all."""

    def located(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        steps = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = F.slice(cumulative_sum(steps), 2, F.size(values))
        return F.when(F.size(values) > 0, F.zip_with(values, ends, span)).otherwise(
            empty_spans()
        )

    def span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start, F.lit(rank), end, F.lit(kind), value, label(value)).cast(
            _SPAN_SCHEMA
        )

    spans = chain_transforms(F.regexp_extract_all(text, F.lit(pattern), 0), located)
    return F.filter(spans, lambda found: found["label"].isNotNull())


def zip_with_previous_max_end(
    spans: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each of some sorted spans with the greatest end of those before it."""
    return F.zip_with(
        spans, F.slice(cumulative_max(spans["end"]), 1, F.size(spans)), combine
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with labels in place of sorted spans. A span inside another gets no label."""

    def rewritten(wide: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # Without a byte order mark, the decoder would drop a U+FEFF that starts the piece.
            piece = F.substring(
                wide, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(b"\0\0\xfe\xff"), piece), "UTF-32")

        def up_to_end(span: Column, reach: Column) -> Column:
            return F.when(
                span["end"] > reach,
                F.concat(between(reach, span["start"]), span["label"]),
            )

        rest = between(F.array_max(spans["end"]), F.length(text))
        return F.concat_ws("", zip_with_previous_max_end(spans, up_to_end), rest)

    # In UTF-32 a code point is found by its number, not by a scan from the start of the text.
    return F.when(
        F.size(spans) > 0, chain_transforms(F.encode(text, "UTF-32"), rewritten)
    ).otherwise(text)
