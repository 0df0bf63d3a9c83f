"""Jobs that store compact summaries of a device log and answer queries from those summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.times import DAY_MS, window_start
from tidelog.operators.bloom import build_bloom_filter, with_membership
from tidelog.operators.validation import get_valid_records, validate_events
from tidelog.sources import offsets
from tidelog.sources.logs import read_events, read_log, scan_log
from tidelog.storage.outputs import write_table
from tidelog.storage.scratch import scratch_scope, stage

# A sketch has at most 2**14 registers, or 16 KB, for a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def sketch_distinct_devices(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write one HyperLogLog sketch of device IDs per block and day to `output/sketches`."""
    # Hash the IDs first because the sketch ignores empty strings.
    device_sketch = F.hll_sketch_agg(F.xxhash64("device_id"), _HLL_LG_CONFIG_K).alias(
        "devices"
    )
    sketches = (
        read_events(spark, source)
        .groupBy("record_key", window_start(DAY_MS).alias("day_start"))
        .agg(F.count("*").alias("event_count"), device_sketch)
    )
    return write_table(sketches, f"{output}/sketches")


def estimate_distinct_devices(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches into estimates at each `grain`: block and day, block, day, and all."""
    grains = F.lit(["block_day", "block", "day", "all"])
    return (
        sketches.cube("record_key", "day_start")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("device_estimate"),
        )
        .select("grain", "record_key", "day_start", "event_count", "device_estimate")
    )


@scratch_scope()
def summarize_seen_devices(
    spark: SparkSession, source: str, output: str, *, until: DataFrame | None = None
) -> DataFrame:
    """Write a Bloom filter of the devices seen so far to `output/filter`.

    The filter covers the log up to the `until` positions, or the whole log by default. Its end
    positions are saved to `output/covered`.
    """
    log = read_log(spark, source)
    end_positions = stage(
        offsets.get_end_positions(scan_log(spark, source)) if until is None else until
    )
    events = get_valid_records(
        validate_events(offsets.filter_before_positions(log, end_positions))
    )
    devices = stage(events.select("device_id").distinct())
    bloom_filter = write_table(
        build_bloom_filter(devices, "device_id"), f"{output}/filter"
    )
    write_table(end_positions, f"{output}/covered")
    return bloom_filter


def flag_returning_devices(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Check devices in newer records against the stored Bloom filter and write `output/devices`.

    `seen_before` has no false negatives, but may have a small number of false positives.
    """
    positions, bloom_filter = (
        spark.read.parquet(f"{output}/{table}") for table in ("covered", "filter")
    )
    events = get_valid_records(
        validate_events(
            offsets.filter_from_positions(read_log(spark, source), positions)
        )
    )
    devices = events.groupBy("device_id").agg(F.count("*").alias("new_events"))
    flagged_devices = with_membership(devices, "device_id", bloom_filter, "seen_before")
    return write_table(flagged_devices, f"{output}/devices")
