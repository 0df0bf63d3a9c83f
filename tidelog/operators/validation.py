"""Decoding and validation for each log type, separating valid records from those to quarantine.

Every `validate_` function keeps all records of a log or stream and adds `reason`, which is null for
a valid record and otherwise identifies the first failed check.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.columns import ENVELOPE_COLUMNS, LOG_COLUMNS
from tidelog.functions.text import decode_text
from tidelog.operators.documents import MALFORMED, NULL_VALUE, OK, decode_documents

NULL_ID = "null_id"
NULL_KEY = "null_key"


def validate_lines(log_df: DataFrame) -> DataFrame:
    """Decode a text log into `event_ms` and `line`, flagging null values."""
    return log_df.withColumns(
        {
            "event_ms": F.unix_millis("record_ts"),
            "line": decode_text(F.col("record_value")),
            "reason": F.when(F.col("record_value").isNull(), NULL_VALUE),
        }
    )


def validate_documents(log_df: DataFrame) -> DataFrame:
    """Decode a device log, flagging only malformed values."""
    reason = F.when(F.col("status") == MALFORMED, MALFORMED)
    return decode_documents(log_df).withColumn("reason", reason)


def validate_events(log_df: DataFrame, *, needs_key: bool = True) -> DataFrame:
    """Decode a device log, requiring a parseable document, a device ID and, if `needs_key`, a key."""
    reason = F.when(F.col("status") != OK, F.col("status"))
    reason = reason.when(F.col("device_id").isNull(), NULL_ID)
    if needs_key:
        reason = reason.when(F.col("record_key").isNull(), NULL_KEY)
    return decode_documents(log_df).withColumn("reason", reason)


def validate_updates(log_df: DataFrame) -> DataFrame:
    """Decode a changelog, flagging malformed values and null keys. Tombstones set `is_delete`."""
    reason = F.when(F.col("status") == MALFORMED, MALFORMED)
    reason = reason.when(F.col("record_key").isNull(), NULL_KEY)
    return decode_documents(log_df).withColumns(
        {"is_delete": F.col("status") == NULL_VALUE, "reason": reason}
    )


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return validated_df.filter(F.col("reason").isNull()).drop("reason")


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their original log columns and rejection reason."""
    return validated_df.filter(F.col("reason").isNotNull()).select(
        *LOG_COLUMNS, "reason"
    )


def prune_columns(validated_df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus those needed for quarantine, nulling the raw value of valid records."""
    raw_value = F.when(F.col("reason").isNotNull(), F.col("record_value")).alias(
        "record_value"
    )
    return validated_df.select(
        *dict.fromkeys((*ENVELOPE_COLUMNS, "event_ms", "reason", *columns)), raw_value
    )


def find_stop_offsets(validated_df: DataFrame) -> DataFrame:
    """Return the `stop_offset` and `reason` of each partition's first invalid record.

    A strict reader stops at this offset. The rows also serve as read positions: `next_offset` is
    the stop offset, or the partition's end offset if all its records are valid.
    """
    invalid_offset = F.when(F.col("reason").isNotNull(), F.col("log_offset"))
    return validated_df.groupBy("log_partition").agg(
        F.min(invalid_offset).alias("stop_offset"),
        F.min_by("reason", invalid_offset).alias("reason"),
        F.coalesce(F.min(invalid_offset), F.max("log_offset") + 1).alias("next_offset"),
        F.count("*").alias("record_count"),
    )
