"""Stateless jobs that process each record of a device log independently."""

from pyspark.sql import DataFrame, SparkSession

from tidelog.columns import ENVELOPE_COLUMNS
from tidelog.jobs.quarantine import (
    RecordCounter,
    read_quarantine,
    write_log_and_quarantine,
)
from tidelog.operators.documents import DOCUMENT_COLUMNS, decode_documents
from tidelog.operators.rewriting import normalize_records, rekey_records
from tidelog.operators.validation import validate_events
from tidelog.sources.logs import read_log
from tidelog.storage.outputs import write_table


def ingest_documents(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write every record as a typed row, with its decoding `status`, to `output/documents`."""
    decoded_df = decode_documents(read_log(spark, source))
    return write_table(
        decoded_df.select(*ENVELOPE_COLUMNS, "status", *DOCUMENT_COLUMNS),
        f"{output}/documents",
    )


def validate_log(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write valid events to `output/log`; quarantine the other records and return them."""
    counter = RecordCounter()
    events_df = write_log_and_quarantine(
        validate_events(counter.watch(read_log(spark, source))), output
    )
    quarantine_df = read_quarantine(spark, output)
    counter.check(events_df, quarantine_df)
    return quarantine_df


def normalize_log(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Copy a log to `output/log` with every document re-encoded; quarantine malformed ones."""
    return write_log_and_quarantine(normalize_records(read_log(spark, source)), output)


def rekey_log(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Copy a log to `output/log` keyed by device id; quarantine records without a parsable id."""
    return write_log_and_quarantine(rekey_records(read_log(spark, source)), output)
