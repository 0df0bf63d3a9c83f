"""Kafka topics as logs. Requires Spark's Kafka connector, `spark-sql-kafka-0-10`, on the classpath.

Topic locations have the form `kafka://host:port,host:port/topic`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions.text import decode_text

_SCHEME = "kafka://"


def is_topic(location: str) -> bool:
    return location.startswith(_SCHEME)


def source_options(location: str, tasks: int) -> dict[str, str]:
    """Return connector options for reading the topic from the earliest offset.

    Offset ranges are split across at least `tasks` tasks, so a busy partition is read in parallel.
    """
    brokers, topic = _split(location)
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "minPartitions": str(tasks),
    }


def get_sink_options(location: str) -> dict[str, str]:
    """Return connector options for writing to the topic."""
    brokers, topic = _split(location)
    return {"kafka.bootstrap.servers": brokers, "topic": topic}


def from_kafka_messages(messages: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the log schema."""
    return messages.select(
        F.col("offset").alias("log_offset"),
        F.col("partition").cast("bigint").alias("log_partition"),
        "topic",
        F.col("timestamp").alias("record_ts"),
        decode_text(F.col("key")).alias("record_key"),
        F.col("value").alias("record_value"),
    )


def to_kafka_messages(records: DataFrame) -> DataFrame:
    """Convert keyed records to the `key` and `value` columns expected by the Kafka sink."""
    return records.select(
        F.col("record_key").cast("binary").alias("key"),
        F.col("record_value").alias("value"),
    )


def _split(location: str) -> tuple[str, str]:
    brokers, _, topic = location.removeprefix(_SCHEME).partition("/")
    if not (is_topic(location) and brokers and topic):
        raise ValueError(f"expected {_SCHEME}host:port/topic, not {location!r}")
    return brokers, topic
