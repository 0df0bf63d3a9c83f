"""Decode and encode the JSON documents sent by devices.

A decoded document consists of `DOCUMENT_COLUMNS`; `history` is a struct and `meta` is a map.
"""

from collections.abc import Iterable
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.columns import ENVELOPE_COLUMNS
from tidelog.functions import json_values as J
from tidelog.functions import plain_json as plain
from tidelog.functions.barriers import pushdown_barrier, chain_transforms

OK = "ok"
NULL_VALUE = "null_value"
MALFORMED = "malformed"

# JSON fields in wire order, mapped to their column names and, for `history`, their data types.
_STRING_FIELDS = {"id": "device_id", "action": "device_action"}
_INTEGER_FIELDS = {"count": "payload_count", "timestamp": "payload_ms"}
_DOCUMENT_FIELDS = {
    **_STRING_FIELDS,
    **_INTEGER_FIELDS,
    "history": "history",
    "meta": "meta",
}
_HISTORY_FIELD_SPECS = {
    "deviceCountInWindow": ("device_count", "int"),
    "deviceBlockCountInWindow": ("block_count", "int"),
    "lastSeenTimestamp": ("last_seen_ms", "bigint"),
    "windowStartTime": ("window_start", "bigint"),
}


def _struct_type(fields: Iterable[tuple[str, str]]) -> str:
    return "struct<" + ", ".join(f"{name}: {dtype}" for name, dtype in fields) + ">"


# Types of the nested fields: with column names, with wire names, and with raw string values.
_META_TYPE = "map<string, string>"
_HISTORY_TYPE = _struct_type(_HISTORY_FIELD_SPECS.values())
_WIRE_HISTORY_TYPE = _struct_type(
    (field, dtype) for field, (_, dtype) in _HISTORY_FIELD_SPECS.items()
)
_NESTED_RAW_TYPES = {
    "history": _struct_type((field, "string") for field in _HISTORY_FIELD_SPECS),
    "meta": _META_TYPE,
}

DOCUMENT_COLUMNS = tuple(_DOCUMENT_FIELDS.values())
DOCUMENT_SCHEMA = (
    "device_id string, device_action string, payload_count bigint, payload_ms bigint, "
    f"history {_HISTORY_TYPE}, meta {_META_TYPE}"
)


def decode_documents(log: DataFrame) -> DataFrame:
    """Add `event_ms`, `status` and the document columns to the records of a log or stream.

    The status is `OK`, `NULL_VALUE` (no value, or JSON null) or `MALFORMED` (invalid UTF-8 or
    JSON, not an object, or a known field that has the wrong type or is out of range). The document
    columns are null unless it is `OK`. Unknown fields are dropped and missing integers default to 0.
    """
    decoded = log
    for columns in _build_decoding_steps():
        decoded = decoded.select("*", *columns)
    return decoded.drop("_is_plain", "_parsed")


@cache
def _build_decoding_steps() -> tuple[list[Column], ...]:
    """Build the columns to add at each step. Only values that miss the fast path are fully parsed."""
    text = F.col("record_value").cast("string")
    is_fast_path = F.col("_is_plain")
    parsed = F.col("_parsed")
    status = (
        F.when(is_fast_path | parsed.isNotNull(), OK)
        .when(J.is_null(text), NULL_VALUE)
        .otherwise(MALFORMED)
    )
    # Referencing `status` prevents filters on these columns from being pushed below its barrier.
    document_columns = [
        F.when(is_fast_path, column)
        .when(F.col("status") == OK, parsed[name])
        .alias(name)
        for name, column in _extract_document_fast_path(text).items()
    ]
    return (
        [
            F.unix_millis("record_ts").alias("event_ms"),
            _is_plain(text).alias("_is_plain"),
        ],
        [F.when(~is_fast_path, _parse_document(text)).alias("_parsed")],
        [pushdown_barrier(status).alias("status")],
        document_columns,
    )


def _is_plain(text: Column) -> Column:
    history_patterns = {
        field: plain.INTEGER_PATTERNS[dtype]
        for field, (_, dtype) in _HISTORY_FIELD_SPECS.items()
    }
    field_patterns = {
        **dict.fromkeys(_STRING_FIELDS, plain.STRING_PATTERN),
        **dict.fromkeys(_INTEGER_FIELDS, plain.INTEGER_PATTERNS["bigint"]),
        "history": plain.fixed_object_pattern(history_patterns),
    }
    return plain.is_fast_path_json(
        text, field_patterns, maps={"meta": plain.STRING_PATTERN}
    )


def _extract_document_fast_path(text: Column) -> dict[str, Column]:
    return {
        **{
            name: plain.extract_string_field(text, field)
            for field, name in _STRING_FIELDS.items()
        },
        **{
            name: plain.extract_integer_field(text, field)
            for field, name in _INTEGER_FIELDS.items()
        },
        "history": plain.extract_nested_field(text, "history", _WIRE_HISTORY_TYPE).cast(
            _HISTORY_TYPE
        ),
        "meta": chain_transforms(
            plain.extract_nested_field(text, "meta", _META_TYPE), J.without_repeats
        ),
    }


def _parse_document(text: Column) -> Column:
    """Parse arbitrary text into a struct of document columns, or null if it isn't a valid document."""
    return chain_transforms(
        F.try_validate_utf8(text),
        J.only_objects,
        lambda json: J.parse_object(
            J.mark_ambiguous_values(json), _build_document_ddl(_NESTED_RAW_TYPES)
        ),
        _reparse_duplicate_fields,
        _group_fields_by_type,
        _to_document_struct,
    )


def _build_document_ddl(field_types: dict[str, str]) -> str:
    """Build the document's DDL schema. Fields missing from `field_types` default to string."""
    return ", ".join(
        f"`{field}` {field_types.get(field, 'string')}" for field in _DOCUMENT_FIELDS
    )


def _reparse_duplicate_fields(leaves: Column) -> Column:
    """Reparse a record that failed only on a nested field overridden by a later duplicate key."""
    corrupt_record = leaves[J.CORRUPT_RECORD_FIELD]

    def parse_nested_fields(flat: Column) -> Column:
        fields = [
            (
                F.from_json(flat[name], _NESTED_RAW_TYPES[name])
                if name in _NESTED_RAW_TYPES
                else flat[name]
            )
            for name in _DOCUMENT_FIELDS
        ]
        aliased_fields = (
            field.alias(name) for field, name in zip(fields, _DOCUMENT_FIELDS)
        )
        type_errors = (~flat[field].startswith("{") for field in _NESTED_RAW_TYPES)
        still_corrupt = F.when(
            reduce(or_, type_errors, flat[J.CORRUPT_RECORD_FIELD].isNotNull()),
            corrupt_record,
        )
        return F.struct(*aliased_fields, still_corrupt.alias(J.CORRUPT_RECORD_FIELD))

    reparsed = chain_transforms(
        J.parse_object(corrupt_record, _build_document_ddl({})), parse_nested_fields
    )
    return F.when(corrupt_record.isNotNull(), reparsed).otherwise(leaves)


def _group_fields_by_type(leaves: Column) -> Column:
    """Group leaf values into `strings`, converted `integers` and `meta`; null if parsing failed."""
    integers = [leaves[f] for f in _INTEGER_FIELDS] + [
        leaves["history"][f] for f in _HISTORY_FIELD_SPECS
    ]
    fields_by_type = F.struct(
        F.array(*(leaves[field] for field in _STRING_FIELDS)).alias("strings"),
        F.transform(F.array(*integers), J.as_integer).alias("integers"),
        leaves["history"].isNotNull().alias("has_history"),
        J.without_repeats(leaves["meta"]).alias("meta"),
    )
    return F.when(
        leaves.isNotNull() & leaves[J.CORRUPT_RECORD_FIELD].isNull(), fields_by_type
    )


def _to_document_struct(kinds: Column) -> Column:
    """Build the struct of document columns; null if a field has the wrong type or is out of range."""
    strings = kinds["strings"]
    integers = kinds["integers"]
    meta = kinds["meta"]
    history_fields = {
        name: integers[index].try_cast(dtype)
        for index, (name, dtype) in enumerate(
            _HISTORY_FIELD_SPECS.values(), start=len(_INTEGER_FIELDS)
        )
    }
    error_conditions = [
        F.exists(strings, J.is_container),
        F.exists(F.map_values(meta), J.is_container),
        F.exists(integers, F.isnull),
        *(value.isNull() for value in history_fields.values()),
    ]
    history_struct = F.struct(
        *(value.alias(name) for name, value in history_fields.items())
    )
    document = F.struct(
        *(
            J.as_string(strings[index]).alias(name)
            for index, name in enumerate(_STRING_FIELDS.values())
        ),
        *(
            integers[index].alias(name)
            for index, name in enumerate(_INTEGER_FIELDS.values())
        ),
        F.when(kinds["has_history"], history_struct).alias("history"),
        F.transform_values(meta, lambda _, value: J.as_string(value)).alias("meta"),
    )
    return F.when(reduce(or_, error_conditions, kinds.isNull()), None).otherwise(
        document
    )


@cache
def document_bytes() -> Column:
    """Serialize the document columns as compact UTF-8 JSON, in wire order and including nulls."""
    fields = {field: F.col(name) for field, name in _DOCUMENT_FIELDS.items()}
    history = F.struct(
        *(
            F.col("history")[name].alias(field)
            for field, (name, _) in _HISTORY_FIELD_SPECS.items()
        )
    )
    fields["history"] = F.when(F.col("history").isNotNull(), history)
    document = F.struct(*(column.alias(field) for field, column in fields.items()))
    return F.to_json(document, {"ignoreNullFields": "false"}).cast("binary")


def encode_documents(documents: DataFrame) -> DataFrame:
    """Encode documents as JSON log records, preserving their keys, timestamps and positions."""
    return documents.select(*ENVELOPE_COLUMNS, document_bytes().alias("record_value"))


def decode_published(log: DataFrame) -> DataFrame:
    """Add `event_ms` and the document columns to records encoded by `document_bytes`.

    These records are known to be well formed, so validation is skipped and no `status` is added.
    """
    field_types = {
        **dict.fromkeys(_INTEGER_FIELDS, "bigint"),
        "history": _WIRE_HISTORY_TYPE,
        "meta": _META_TYPE,
    }
    parsed = F.from_json(
        F.col("record_value").cast("string"), _build_document_ddl(field_types)
    )
    return (
        log.withColumn("_document", pushdown_barrier(parsed))
        .withColumn("_document", F.col("_document").cast(f"struct<{DOCUMENT_SCHEMA}>"))
        .select(
            *log.columns, F.unix_millis("record_ts").alias("event_ms"), "_document.*"
        )
    )


def find_unknown_fields(decoded: DataFrame) -> DataFrame:
    """Return `event_ms`, `field_level` and `field_name` for each field dropped during decoding."""
    text = F.col("record_value").cast("string")
    levels = {
        "document": (text, _DOCUMENT_FIELDS),
        "history": (
            J.parse_object(text, "history string")["history"],
            _HISTORY_FIELD_SPECS,
        ),
    }
    unknown_fields = [
        F.struct(
            F.lit(level).alias("field_level"),
            F.array_except(F.json_object_keys(json), F.lit(list(known_fields))).alias(
                "names"
            ),
        )
        for level, (json, known_fields) in levels.items()
    ]
    return (
        decoded.filter(F.col("status") == OK)
        .select("event_ms", F.inline(F.array(*unknown_fields)))
        .select("event_ms", "field_level", F.explode("names").alias("field_name"))
    )
