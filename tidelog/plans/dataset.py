"""Readers for the tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidelog.columns import TIME_ORDER_COLUMNS
from tidelog.operators.history import CounterWindows, with_history
from tidelog.sources import logs, offsets
from tidelog.storage.scratch import stage


@dataclass(frozen=True)
class Dataset:
    """A directory that stores each log or table as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return get_table_path(self.folder, table_name)

    def log(self, name: str) -> DataFrame:
        return logs.read_log(self.spark, self.path(name))

    def lines(self) -> DataFrame:
        return logs.read_lines(self.spark, self.path("text_log"))

    def events(self) -> DataFrame:
        return logs.read_events(self.spark, self.path("device_log"))

    def staged_events(self, *extra_columns: str) -> DataFrame:
        """Stage decoded events for reuse, keeping position, time, key, ID and `extra_columns`."""
        return stage(
            self.events().select(
                *TIME_ORDER_COLUMNS, "record_key", "device_id", *extra_columns
            )
        )

    def history(self, windows: CounterWindows = CounterWindows()) -> DataFrame:
        """Return events enriched with their per-partition history."""
        return with_history(self.staged_events("history"), windows)

    def updates(self) -> DataFrame:
        return logs.read_updates(self.spark, self.path("last_seen_log"))

    def staged_updates(self) -> DataFrame:
        """Stage decoded updates for reuse, keeping position, time, key and `is_delete`."""
        return stage(
            self.updates().select(*TIME_ORDER_COLUMNS, "record_key", "is_delete")
        )

    def commits(self) -> DataFrame:
        return offsets.read_commits(self.spark, self.path("read_commits"))

    def committed(self, log_name: str) -> DataFrame:
        """Return the committed offsets that separate a log's consumed records from new ones."""
        return offsets.get_committed_positions(self.commits(), log_name)


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"
