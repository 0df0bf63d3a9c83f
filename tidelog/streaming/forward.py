"""Forward a job's output log to Kafka."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.sources import kafka
from tidelog.storage.batches import BATCH_COLUMN
from tidelog.streaming.runner import TriggerConfig, RunningJob, start_query

# Count logs have no offsets, so `log_offset` is read as null for them.
_SCHEMA = (
    "log_partition bigint, log_offset bigint, record_key binary, record_value binary"
)


def start_forwarding(
    spark: SparkSession,
    source: str,
    topic: str,
    progress: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Send the keys and values of a log folder to `kafka://host:port/topic`, at least once."""
    options = kafka.get_sink_options(topic)

    def write_to_kafka(records: DataFrame, _: int) -> None:
        order_for_kafka(records).write.save(format="kafka", mode="append", **options)

    writer = read_published_stream(spark, source, pace).writeStream.foreachBatch(
        write_to_kafka
    )
    return RunningJob([start_query(writer, progress, pace)])


def read_published_stream(
    spark: SparkSession, source: str, pace: TriggerConfig
) -> DataFrame:
    """Read a log folder as a stream, tagging each record with the `batch` that published it."""
    reader = spark.readStream.options(recursiveFileLookup=True, **pace.source_options)
    batch = F.regexp_extract(
        "_metadata.file_path", rf"/{BATCH_COLUMN}=(\d+)/[^/]*\z", 1
    )
    return (
        reader.schema(_SCHEMA)
        .parquet(source)
        .withColumn(BATCH_COLUMN, batch.try_cast("bigint"))
    )


def order_for_kafka(records: DataFrame) -> DataFrame:
    """Convert records to Kafka messages, partitioned by key and sorted in publish order.

    Kafka preserves per-key ordering only if a single task sends all messages for that key.
    """
    partitioned_df = records.repartition("record_key")
    return kafka.to_kafka_messages(
        partitioned_df.sortWithinPartitions(BATCH_COLUMN, "log_partition", "log_offset")
    )
