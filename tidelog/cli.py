"""Command-line interface: `python -m tidelog JOB --option value ...`.

Each job's options are generated from its function signature, and its help text from its docstring.
"""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Mapping, Sequence
from threading import Thread

from pyspark.sql import SparkSession

from tidelog.jobs import (
    change_logs,
    corrections,
    documents,
    history,
    learning,
    lists,
    lookups,
    summaries,
    words,
)
from tidelog.plans.catalog import discover_queries
from tidelog.session import create_session_builder
from tidelog.storage.outputs import write_table
from tidelog.streaming import archive, copies, forward, joins, live, tables
from tidelog.streaming import devices as device_streams
from tidelog.streaming import history as history_streams
from tidelog.streaming import words as word_streams
from tidelog.streaming.runner import TriggerConfig, RunningJob


def run_query(spark: SparkSession, name: str, data: str, output: str) -> None:
    """Run a named query over the tables in a data folder, and write it to `output/<name>`."""
    write_table(discover_queries()[name](spark, data), f"{output}/{name}")


JOBS: dict[str, Callable] = {
    "stream-word-count": word_streams.start_windowed_word_count,
    "stream-binary-window-count": word_streams.start_binary_window_count,
    "stream-word-totals": word_streams.start_total_word_count,
    "stream-word-total-updates": word_streams.start_total_updates,
    "stream-closed-word-count": word_streams.start_closed_word_count,
    "stream-word-lists": word_streams.start_word_lists,
    "stream-enrich": history_streams.start_enrichment,
    "stream-fan-out": history_streams.start_fan_out,
    "stream-burst-alerts": history_streams.start_burst_alerts,
    "stream-event-counts": device_streams.start_event_counts,
    "stream-silence-alerts": device_streams.start_silence_alerts,
    "stream-normalize": copies.start_normalizing,
    "stream-rekey": copies.start_rekeying,
    "stream-retry-filter": copies.start_retry_filter,
    "stream-latest-table": tables.start_latest_table,
    "stream-window-count-join": joins.start_window_count_join,
    "stream-snapshot-join": joins.start_snapshot_join,
    "stream-last-seen-join": joins.start_last_seen_join,
    "stream-feedback-join": joins.start_feedback_join,
    "stream-forward": forward.start_forwarding,
    "stream-archive": archive.start_archiving,
    "verify-archive": archive.verify_archive,
    "tokenize": words.write_tokens,
    "count-words": words.backfill_word_counts,
    "roll-up-words": words.roll_up_word_counts,
    "merge-word-counts": words.merge_new_word_counts,
    "export-count-lines": words.export_count_lines,
    "export-window-counts": words.export_window_counts,
    "export-total-counts": words.export_total_counts,
    "export-total-lines": words.export_total_lines,
    "ingest": documents.ingest_documents,
    "validate": documents.validate_log,
    "normalize": documents.normalize_log,
    "rekey": documents.rekey_log,
    "enrich": history.backfill_history,
    "enrich-with-metrics": history.backfill_with_metrics,
    "enrich-strictly": history.backfill_until_bad_record,
    "enrich-new": history.enrich_new_records,
    "correct-history": corrections.correct_history,
    "export-enriched": history.export_history,
    "reingest": history.reingest_enriched_log,
    "latest-table": change_logs.build_latest_table,
    "last-seen-snapshot": change_logs.build_last_seen_snapshot,
    "version-table": change_logs.build_version_table,
    "compact": change_logs.compact_log,
    "apply-changes": change_logs.apply_new_changes,
    "list-devices": lists.list_devices,
    "count-blocks": lookups.backfill_block_counts,
    "look-up-words": lookups.answer_word_requests,
    "look-up-blocks": lookups.answer_block_requests,
    "look-up-devices": lookups.answer_device_requests,
    "look-up-live": live.answer_from_live_state,
    "look-up-state": live.answer_from_enrichment_state,
    "open-counters": live.export_open_counters,
    "sketch-devices": summaries.sketch_distinct_devices,
    "summarize-seen-devices": summaries.summarize_seen_devices,
    "flag-returning-devices": summaries.flag_returning_devices,
    "score-denials": learning.score_new_denials,
    "forecast-load": learning.backtest_load_forecast,
    "cluster-devices": learning.cluster_devices,
    "score-anomalies": learning.score_anomalies,
    "query": run_query,
}


class _KeyValueAction(argparse.Action):
    """Argparse action that parses NAME=VALUE arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


_KEY_VALUE_ARG_KWARGS = {
    "action": _KeyValueAction,
    "nargs": "+",
    "metavar": "NAME=VALUE",
}
_ARG_KWARGS_BY_TYPE = {
    str: {},
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    int | None: {"type": int},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    Mapping[str, str]: _KEY_VALUE_ARG_KWARGS,
    Mapping[str, str] | None: _KEY_VALUE_ARG_KWARGS,
}


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, program: str = "tidelog"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.annotation is TriggerConfig:
                _add_streaming_options(subparser)
            elif (job, parameter.name) == (run_query, "name"):
                subparser.add_argument(
                    "name", choices=sorted(discover_queries()), metavar="NAME"
                )
            elif parameter.kind is not parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "tidelog",
) -> None:
    options = vars(build_parser(jobs, program).parse_args(argv))
    name = options.pop("job")
    if "interval" in options:
        options["pace"] = TriggerConfig(
            options.pop("interval"), dict(options.pop("source_option"))
        )

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tidelog").setLevel(logging.INFO)
    spark = create_session_builder(f"{program} {name}").getOrCreate()
    result = jobs[name](spark, **options)
    if isinstance(result, RunningJob):
        _run_until_signalled(result)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(flag, **_ARG_KWARGS_BY_TYPE[parameter.annotation], **kwargs)


def _add_streaming_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--interval", help="keep running, with a batch this often, such as '30 seconds'"
    )
    parser.add_argument(
        "--source-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option of the source, such as maxOffsetsPerTrigger",
    )


def _run_until_signalled(job: RunningJob) -> None:
    """Wait for the job to finish, stopping it gracefully on SIGINT or SIGTERM."""

    def handle_signal(*_: object) -> None:
        # The handler interrupts a JVM call, so it can't reuse that thread's Py4J connection.
        Thread(target=job.stop).start()

    previous_handlers = {
        signum: signal.signal(signum, handle_signal)
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        job.wait()
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
