"""Test harness for running streaming jobs on test-supplied records."""

from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from tests.building import Record, append_records
from tests.walkthrough import RESULT_COLUMNS
from tidelog.operators.documents import decode_documents
from tidelog.operators.history import flatten_enriched
from tidelog.streaming import history


@dataclass
class JobDirs:
    """Source, output and progress directories for a streaming job under test."""

    spark: SparkSession
    root: Path

    def __post_init__(self) -> None:
        (self.root / "source").mkdir()
        self.source, self.output, self.progress = (
            str(self.root / name) for name in ("source", "output", "progress")
        )

    def deliver(self, records) -> None:
        append_records(self.root / "source", records)

    def start(self, job, **settings):
        return job(self.spark, self.source, self.output, self.progress, **settings)

    def run(self, job, records=(), **settings) -> None:
        if records:
            self.deliver(records)
        self.start(job, **settings).wait()

    def forget_last_commit(self, query: str = "records") -> None:
        """Delete the latest checkpoint commit to simulate a crash just before the batch commits."""
        commits_dir = Path(self.progress, "checkpoints", query, "commits")
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        latest_commit.unlink()
        (commits_dir / f".{latest_commit.name}.crc").unlink(missing_ok=True)

    def enriched(self):
        log = history.enriched_log(self.spark, self.output).read()
        return flatten_enriched(decode_documents(log)).select(*RESULT_COLUMNS)


def line(
    offset: int, timestamp_ms: int, text: str | None, partition: int = 0
) -> Record:
    return Record(partition, offset, timestamp_ms, None, text)
