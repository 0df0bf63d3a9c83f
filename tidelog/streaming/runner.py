"""Start and stop a job's streaming queries."""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidelog.execution import BatchHandler, force_evaluation
from tidelog.jobs.quarantine import BatchIngestor
from tidelog.session import create_job_session
from tidelog.sources.logs import stream_log
from tidelog.state.settings import save_or_validate_settings
from tidelog.storage.batches import BatchFolders, BatchLog
from tidelog.storage.folders import Folder

_POLL_SECONDS = 0.05


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and source rate limits for a streaming job.

    With an `interval` such as "30 seconds", the job runs until stopped; without one, it processes
    the available data and terminates. In both modes a backlog is read in batches of limited size;
    `source_options` can set a different limit, such as `maxOffsetsPerTrigger`.
    """

    interval: str | None = None
    source_options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class RunningJob:
    """Handle to a started job's queries. Used as a context manager, it stops them on exit."""

    queries: Sequence[StreamingQuery]

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        with self:
            while not all(
                [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
            ):
                continue

    def catch_up(self) -> None:
        """Block until all available source data is processed. The job keeps running."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop the job once the batch in progress has ended."""
        for query in self.queries:
            _await_end_of_batch(query)
            query.stop()

    def __enter__(self) -> "RunningJob":
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's paths and trigger configuration, with methods to start its queries."""

    spark: SparkSession
    output: str
    progress: str
    pace: TriggerConfig

    @property
    def state_path(self) -> str:
        return state_path(self.progress)

    @cached_property
    def _session(self) -> SparkSession:
        return create_job_session(self.spark)

    def claim(
        self, name: str, written: BatchFolders | None = None, **settings: int | None
    ) -> "StreamJob":
        """Validate the output and progress folders, saving the settings on the first run.

        The folders must be new, or consistent with each other and with this job and its settings.
        For a job that writes no reports, `written` identifies the completed batches.
        """
        ingestor = BatchIngestor(self.spark, self.output)
        completed_batches = (
            written.numbers() if written else ingestor.finished_batches()
        )
        is_first_run = not Folder(self.spark, f"{self.progress}/checkpoints").exists()
        if is_first_run and completed_batches:
            raise ValueError(
                f"{self.output} holds batches that {self.progress} knows nothing of"
            )
        save_or_validate_settings(self.spark, self.progress, job=name, **settings)
        return self

    def read(self, source: str) -> DataFrame:
        return stream_log(self._session, source, self.pace.source_options)

    def start(
        self,
        validated_df: DataFrame,
        step: BatchHandler,
        screen: BatchHandler | None = None,
    ) -> RunningJob:
        """Quarantine each batch's invalid records and run `step` on the rest, via `BatchIngestor`."""
        ingestor = BatchIngestor(self.spark, self.output)
        return self.start_unchecked(
            validated_df, partial(ingestor.process, step=step, screen=screen)
        )

    def start_unchecked(self, records_df: DataFrame, step: BatchHandler) -> RunningJob:
        """Run `step` on each batch without quarantining any records."""
        return RunningJob(
            [self._launch(records_df.writeStream.foreachBatch(step), "records")]
        )

    def start_aggregation(
        self,
        validated_df: DataFrame,
        aggregated_df: DataFrame,
        output_mode: str,
        log: BatchLog,
    ) -> RunningJob:
        """Start an aggregation with Spark-managed state and append its results to `log`.

        A second query reads the source again to quarantine invalid records, so this suits records
        that are cheap to validate.
        """
        writer = aggregated_df.writeStream.outputMode(output_mode).foreachBatch(
            partial(_publish, log)
        )
        aggregation_query = self._launch(writer, "aggregation")
        return RunningJob(
            [aggregation_query, *self.start(validated_df, lambda *_: None).queries]
        )

    def start_relayed(
        self,
        validated_df: DataFrame,
        schema: str,
        aggregate: Callable[[DataFrame], DataFrame],
        log: BatchLog,
    ) -> RunningJob:
        """Append an aggregation with Spark-managed state to `log`, decoding the source only once.

        Each batch writes the columns in `schema` to a staging folder, then runs the aggregation
        until it has processed the staged data.
        """
        staging_log = BatchLog(self.spark, f"{self.state_path}/relay", schema)
        checkpoint = f"{self.progress}/checkpoints/aggregation"

        def stage_and_aggregate(batch_df: DataFrame, batch: int) -> None:
            staging_log.append(batch_df, batch)
            aggregated_df = aggregate(staging_log.follow(self._session))
            writer = aggregated_df.writeStream.foreachBatch(partial(_publish, log))
            start_query(writer, checkpoint, TriggerConfig()).awaitTermination()
            staging_log.folders.retire(lambda staged_batch: staged_batch < batch)

        return self.start(validated_df, stage_and_aggregate)

    def _launch(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        return start_query(writer, f"{self.progress}/checkpoints/{name}", self.pace)


def state_path(progress: str) -> str:
    """Return the path of the state tables under a job's progress folder."""
    return f"{progress}/state"


def start_query(
    writer: DataStreamWriter, checkpoint: str, trigger_config: TriggerConfig
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _publish(log: BatchLog, rows: DataFrame, batch: int) -> None:
    if log.folders.has(batch):
        # Spark commits a batch's state only if the batch is evaluated.
        force_evaluation(rows)
    else:
        log.append(rows, batch)


def _await_end_of_batch(query: StreamingQuery) -> None:
    """Wait until the query is idle or, if it has a backlog, has just finished a batch."""

    def get_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return None if progress is None else progress.timestamp

    initial_timestamp = get_progress_timestamp()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_progress_timestamp() == initial_timestamp
    ):
        time.sleep(_POLL_SECONDS)
