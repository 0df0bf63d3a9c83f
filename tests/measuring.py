"""Helpers for collecting Spark stage metrics: input, shuffle and output rows, and memory usage."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Count rows `read` (from files or caches), `shuffled` and `written` within the block.

    The yielded counter is populated only after the block exits.
    """
    context = spark.sparkContext._jsc.sc()
    row_counts = Counter()
    first_stage_id = context.dagScheduler().nextStageId()
    yield row_counts
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        stage = context.statusStore().lastStageAttempt(stage_id)
        row_counts["read"] += stage.inputRecords()
        row_counts["shuffled"] += stage.shuffleWriteRecords()
        row_counts["written"] += stage.outputRecords()


def measure_write_execution_memory(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run the action and sum peak execution memory (sorts, hash tables) over its write stages."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    stages = map(context.statusStore().lastStageAttempt, stage_ids)
    return sum(stage.peakExecutionMemory() for stage in stages if stage.outputRecords())
