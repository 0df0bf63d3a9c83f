"""Decode record values into text lines and tokenize them into words."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches Unicode word characters, the empty token before a leading delimiter, or an empty line.
_WORD_PATTERN = r"(?U)\w++|\A(?=\W++\w)|\A\z"


def decode_text(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def words(line: Column | str) -> Column:
    """Tokenize a line into lowercase words, preserving order and duplicates.

    Equivalent to splitting on delimiters: an empty line yields one empty token, and a delimiter
    before the first word yields a leading empty token. A line of only delimiters yields no tokens.
    """
    return F.regexp_extract_all(F.lower(line), F.lit(_WORD_PATTERN), 0)


def has_words(line: Column | str) -> Column:
    """Return whether `words` would yield any tokens, stopping at the first match."""
    return F.lower(line).rlike(_WORD_PATTERN)
