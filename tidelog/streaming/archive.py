"""Archive raw streams so that backfills can replay them."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelog.execution import cached, run_concurrently
from tidelog.functions.times import DAY_MS, window_start
from tidelog.sources.logs import LOG_SCHEMA
from tidelog.storage.batches import BatchFolders
from tidelog.storage.folders import Folder
from tidelog.storage.outputs import create_empty_df
from tidelog.storage.tables import SnapshotTable
from tidelog.streaming.runner import TriggerConfig, RunningJob, StreamJob

_ARCHIVED_SCHEMA = f"{LOG_SCHEMA}, day_start bigint"
_MANIFEST_KEY_COLUMNS = ("log_name", "log_partition", "day_start")

# Aggregate function for each manifest metric, applied both across records and across batches.
_MANIFEST_AGGREGATES = {
    "record_count": F.sum,
    "first_offset": F.min,
    "last_offset": F.max,
    "null_values": F.sum,
    "value_bytes": F.sum,
    "value_checksum": F.sum,
}
_MANIFEST_SCHEMA = ", ".join(
    [
        "log_name string",
        *(f"{n} bigint" for n in (*_MANIFEST_KEY_COLUMNS[1:], *_MANIFEST_AGGREGATES)),
    ]
)


class ArchiveMismatchError(RuntimeError):
    """Raised when the archived records do not match the manifest."""


def start_archiving(
    spark: SparkSession,
    sources: Mapping[str, str],
    archive: str,
    progress: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Append each named log's records unchanged to `archive/logs/<name>`, partitioned by UTC day.

    Any job can use an archived log as its source, and a filter on `day_start` prunes partitions.
    Each batch's files are read back and validated before they become visible. `archive/manifest` is
    then updated with the counts, offsets and checksums for each log, partition and day.
    """
    job = StreamJob(spark, archive, progress, pace)
    manifest = archive_manifest(spark, archive)
    job.claim(f"archive of {', '.join(sorted(sources))}", written=manifest.folders)

    def archive_log(
        records: DataFrame, entries: DataFrame, batch: int, log_name: str
    ) -> None:
        def write_and_validate(folder: Folder) -> None:
            log_df = records.filter(F.col("log_name") == log_name).drop("log_name")
            log_df.hint("rebalance", "day_start").write.partitionBy(
                "day_start"
            ).parquet(folder.path)
            _validate_against_manifest(
                entries.filter(F.col("log_name") == log_name),
                _read_log(spark, folder.path, log_name),
            )

        BatchFolders(spark, archived_log_path(archive, log_name)).write_once(
            batch, write_and_validate
        )

    def process_batch(records: DataFrame, batch: int) -> None:
        with cached(records, fill=False), cached(
            _compute_manifest_entries(records)
        ) as entries:
            run_concurrently(
                spark,
                *(
                    partial(archive_log, records, entries, batch, name)
                    for name in sources
                ),
            )
            manifest.replace(
                _combine(entries.unionByName(manifest.read(before=batch))), batch
            )

    streams = (
        job.read(sources[name]).withColumn("log_name", F.lit(name))
        for name in sorted(sources)
    )
    day_start = window_start(DAY_MS, F.unix_millis("record_ts"))
    return job.start_unchecked(
        reduce(DataFrame.unionByName, streams).withColumn("day_start", day_start),
        process_batch,
    )


def verify_archive(spark: SparkSession, archive: str) -> None:
    """Re-read all archived records and raise an error unless they match the manifest exactly."""
    manifest = archive_manifest(spark, archive)
    next_batch = manifest.folders.last() + 1
    records = create_empty_df(
        spark, StructType.fromDDL(f"{_ARCHIVED_SCHEMA}, log_name string")
    )
    for name in Folder(spark, f"{archive}/logs").names(""):
        log_df = _read_log(
            spark, archived_log_path(archive, name), name, "batch bigint"
        )
        records = records.unionByName(
            log_df.filter(F.col("batch") < next_batch).drop("batch")
        )
    _validate_against_manifest(manifest.read(next_batch), records)


def archived_log_path(archive: str, log_name: str) -> str:
    return f"{archive}/logs/{log_name}"


def archive_manifest(spark: SparkSession, archive: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{archive}/manifest", _MANIFEST_SCHEMA)


def _read_log(
    spark: SparkSession, path: str, log_name: str, *extra_fields: str
) -> DataFrame:
    schema = ", ".join([_ARCHIVED_SCHEMA, *extra_fields])
    return (
        spark.read.schema(schema).parquet(path).withColumn("log_name", F.lit(log_name))
    )


def _compute_manifest_entries(records: DataFrame) -> DataFrame:
    value = F.coalesce("record_value", F.lit(b""))
    offset = F.col("log_offset")
    metrics = {
        "record_count": F.lit(1),
        "first_offset": offset,
        "last_offset": offset,
        "null_values": F.isnull("record_value").cast("int"),
        "value_bytes": F.length(value),
        "value_checksum": F.crc32(value),
    }
    return _combine(records.withColumns(metrics))


def _combine(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*_MANIFEST_KEY_COLUMNS).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in _MANIFEST_AGGREGATES.items())
    )


def _validate_against_manifest(entries: DataFrame, records: DataFrame) -> None:
    all_entries = entries.unionByName(_compute_manifest_entries(records))
    mismatch = (
        all_entries.groupBy(all_entries.columns)
        .count()
        .filter(F.col("count") != 2)
        .first()
    )
    if mismatch:
        name, partition, day = mismatch[:3]
        raise ArchiveMismatchError(
            f"{name} differs in partition {partition} on the day from {day}"
        )
