"""Apply stateless, per-record rewrites to a device log or stream.

Records that can't be rewritten keep their original key and value, and have a `reason` set.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.columns import LOG_COLUMNS
from tidelog.operators.documents import MALFORMED, OK, document_bytes
from tidelog.operators.stamping import rekey_by_device
from tidelog.operators.validation import validate_documents, validate_events

_VALIDATED_RECORD_COLUMNS = (*LOG_COLUMNS, "event_ms", "reason")


def normalize_records(log: DataFrame) -> DataFrame:
    """Re-encode every document in the wire format. JSON null becomes a null value."""
    status = F.col("status")
    value = F.when(status == OK, document_bytes()).when(
        status == MALFORMED, F.col("record_value")
    )
    return (
        validate_documents(log)
        .withColumn("record_value", value)
        .select(*_VALIDATED_RECORD_COLUMNS)
    )


def rekey_records(log: DataFrame) -> DataFrame:
    """Rekey documents by device ID where present, adding the record's timestamp and log position."""
    validated = validate_events(log, needs_key=False).withColumn(
        "old_key", F.col("record_key")
    )
    is_valid = F.col("reason").isNull()
    rewritten_columns = {
        "record_key": F.when(is_valid, F.col("record_key")).otherwise(F.col("old_key")),
        "record_value": F.when(is_valid, document_bytes()).otherwise(
            F.col("record_value")
        ),
    }
    return (
        rekey_by_device(validated)
        .withColumns(rewritten_columns)
        .select(*_VALIDATED_RECORD_COLUMNS)
    )
