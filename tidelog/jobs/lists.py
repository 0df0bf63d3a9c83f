"""Job that stores lists of the devices that sent events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.times import MINUTE_MS, window_start
from tidelog.operators.lists import build_list_segments
from tidelog.sources.logs import read_events
from tidelog.storage.outputs import write_table
from tidelog.storage.scratch import scratch_scope, stage

LIST_KEYS = ("log_partition", "record_key", "window_start")


@scratch_scope()
def list_devices(
    spark: SparkSession, source: str, output: str, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Write the device ids per partition, block and window, in offset order, to `output/segments`.

    Long lists are split into numbered segments, so there is no limit on list length.
    """
    events_df = read_events(spark, source).withColumn(
        "window_start", window_start(window_ms)
    )
    events_df = stage(events_df.select(*LIST_KEYS, "log_offset", "device_id"))
    segments_df = build_list_segments(
        events_df, LIST_KEYS, ["log_offset"], F.col("device_id")
    )
    return write_table(segments_df, f"{output}/segments")
