"""Replay stored logs through streaming jobs, one batch at a time."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.columns import POSITION_COLUMNS
from tidelog.execution import get_core_count, run_concurrently
from tidelog.session import create_job_session
from tidelog.sources.offsets import filter_before_positions, filter_from_positions
from tidelog.storage.folders import Folder
from tidelog.storage.scratch import create_scratch_folder
from tidelog.streaming.runner import TriggerConfig, RunningJob

NUM_BATCHES = 3

_DELIVERY_COLUMN = "delivery"
_SAMPLES_PER_BATCH = 100

# A batch's files have overlapping offset ranges, so splitting them across triggers would read
# records out of order.
_UNLIMITED_FILES_OPTIONS = {"maxFilesPerTrigger": str(2**31 - 1)}


class Replay:
    """Split stored logs into batches and deliver them to source folders one at a time.

    The records are delivered unchanged. `output` and `progress` are scratch folders for the job.
    """

    def __init__(self, logs: Sequence[DataFrame], batches: int):
        """Stage the batches. Each log needs a `delivery` column with zero-based batch IDs."""
        spark = logs[0].sparkSession
        # Replay state is temporary, so one shuffle partition per core is enough.
        self._spark = create_job_session(
            spark, {"spark.sql.shuffle.partitions": str(get_core_count(spark))}
        )
        self._batches = batches
        self._root = Folder(self._spark, create_scratch_folder(self._spark))
        self.output = f"{self._root.path}/output"
        self.progress = f"{self._root.path}/progress"
        self.sources = [
            f"{self._root.path}/source-{index}" for index in range(len(logs))
        ]
        for log, source in zip(logs, self.sources):
            # A single write partitioned by `delivery` would sort, and therefore buffer, all of
            # each task's records.
            run_concurrently(
                spark,
                *(
                    partial(_write_pending_batch, log, source, n)
                    for n in range(batches)
                ),
            )
            Folder(self._spark, source).create()

    @classmethod
    def by_offset(cls, *logs: DataFrame, batches: int = NUM_BATCHES) -> "Replay":
        """Split the logs into roughly equal batches by offset range across all partitions."""
        return cls(_cut(logs, "log_offset", batches), batches)

    @classmethod
    def by_time(cls, *logs: DataFrame, batches: int = NUM_BATCHES) -> "Replay":
        """Split the logs into roughly equal batches by record timestamp range across all logs."""
        return cls(_cut(logs, "unix_millis(record_ts)", batches), batches)

    @classmethod
    def around(cls, log: DataFrame, positions: DataFrame) -> "Replay":
        """Split the log into two batches: records before the read positions, then the rest."""
        before_df = filter_before_positions(log, positions).withColumn(
            _DELIVERY_COLUMN, F.lit(0)
        )
        remaining_df = filter_from_positions(log, positions).withColumn(
            _DELIVERY_COLUMN, F.lit(1)
        )
        return cls([before_df.unionByName(remaining_df)], batches=2)

    def deliveries(self) -> Iterator[int]:
        """Move each batch into the source folders in order and yield its ID."""
        for batch in range(self._batches):
            for source in self.sources:
                pending_folder = Folder(self._spark, _pending_batch_path(source, batch))
                if pending_folder.exists():
                    pending_folder.move_to(Folder(self._spark, f"{source}/{batch}"))
            yield batch

    def start(
        self,
        job: Callable[..., RunningJob],
        *,
        pace: TriggerConfig = TriggerConfig(),
        **settings: object,
    ) -> RunningJob:
        """Call a job's `start_` function with the folders of this replay.

        Unless `pace` sets its own source options, a delivered batch is never split across triggers.
        """
        pace = TriggerConfig(
            pace.interval, pace.source_options or _UNLIMITED_FILES_OPTIONS
        )
        return job(
            self._spark,
            *self.sources,
            self.output,
            self.progress,
            pace=pace,
            **settings,
        )

    def runs(self, job: Callable[..., RunningJob], **settings: object) -> Iterator[int]:
        """Deliver each batch, run the job to completion from its checkpoint, and yield the batch ID."""
        for batch in self.deliveries():
            self.start(job, **settings).wait()
            yield batch

    def run(self, job: Callable[..., RunningJob], **settings: object) -> str:
        """Run the job on every batch, and return its output folder."""
        list(self.runs(job, **settings))
        return self.output


def _pending_batch_path(source: str, batch: int) -> str:
    return f"{source}-waiting/{batch}"


def _write_pending_batch(log: DataFrame, source: str, batch: int) -> None:
    """Stage a batch for delivery. Skip it if empty, since an empty file would count as a batch."""
    batch_df = log.filter(F.col(_DELIVERY_COLUMN) == batch).drop(_DELIVERY_COLUMN)
    if not batch_df.isEmpty():
        batch_df.write.parquet(_pending_batch_path(source, batch))


def _cut(logs: Sequence[DataFrame], expression: str, batches: int) -> list[DataFrame]:
    """Assign batch IDs by ranges of `expression`, with boundaries from a deterministic sample."""
    value = F.expr(expression)
    position_hash = F.xxhash64(*POSITION_COLUMNS)
    values_df = reduce(
        DataFrame.union, (log.select(position_hash, value) for log in logs)
    ).toDF("lot", "value")
    sample = (
        values_df.orderBy("lot", "value").limit(_SAMPLES_PER_BATCH * batches).collect()
    )
    distinct_values = sorted({row.value for row in sample})
    boundaries = [
        distinct_values[len(distinct_values) * n // batches]
        for n in range(1, batches)
        if distinct_values
    ]
    batch = sum(((value >= boundary).cast("int") for boundary in boundaries), F.lit(0))
    return [log.withColumn(_DELIVERY_COLUMN, batch) for log in logs]
