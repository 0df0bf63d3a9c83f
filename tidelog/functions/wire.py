"""Text and binary wire formats for published counts and events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LONG_BYTES = 8


def encode_long(number: Column | str) -> Column:
    """Encode a 64-bit integer as 8 big-endian, two's complement bytes."""
    return F.unhex(F.lpad(F.hex(number), 2 * _LONG_BYTES, "0"))


def decode_long(data: Column | str) -> Column:
    """Decode a 64-bit integer encoded by `encode_long`."""
    return F.conv(F.hex(data), 16, -10).cast("bigint")


def encode_windowed_key(key: Column, window_start: Column) -> Column:
    """Encode the key as UTF-8, followed by the window start as 8 bytes."""
    return F.concat(key.cast("binary"), encode_long(window_start))


def decode_windowed_key(data: Column) -> tuple[Column, Column]:
    """Decode the output of `encode_windowed_key` into the key and window start."""
    key = F.substr(data, F.lit(1), F.length(data) - _LONG_BYTES)
    return key.cast("string"), decode_long(F.substr(data, F.lit(-_LONG_BYTES)))


def format_count_line(
    word: Column, start: Column, end: Column, count: Column
) -> Column:
    """Format a windowed count as `[word@start/end] count`. Words never contain these delimiters."""
    return F.concat(
        F.lit("["), word, F.lit("@"), start, F.lit("/"), end, F.lit("] "), count
    )


def parse_count_line(line: Column | str) -> list[Column]:
    """Parse a `format_count_line` line into `word`, `window_start`, `window_end`, `word_count`."""
    bounds = F.substring_index(F.substring_index(line, "]", 1), "@", -1)
    return [
        F.substr(F.substring_index(line, "@", 1), F.lit(2)).alias("word"),
        F.substring_index(bounds, "/", 1).cast("bigint").alias("window_start"),
        F.substring_index(bounds, "/", -1).cast("bigint").alias("window_end"),
        F.substring_index(line, " ", -1).cast("bigint").alias("word_count"),
    ]


def format_field(name: Column, value: Column) -> Column:
    """Format a field as `name=value` without quoting or escaping. Null is written as `null`."""
    return F.concat(name, F.lit("="), F.coalesce(value.cast("string"), F.lit("null")))


def format_record(type_name: str, **fields: Column) -> Column:
    """Format a record as `TypeName [name=value, ...]`."""
    body = F.concat_ws(
        ", ", *(format_field(F.lit(name), value) for name, value in fields.items())
    )
    return F.concat(F.lit(f"{type_name} ["), body, F.lit("]"))
