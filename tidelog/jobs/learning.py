"""Jobs that fit a model to a stored device log, save it, and apply the saved model."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.columns import POSITION_COLUMNS
from tidelog.functions.times import DAY_MS
from tidelog.models import anomalies, behaviour, denials, forecast
from tidelog.operators.history import HISTORY_INPUT_COLUMNS, with_history
from tidelog.sources import offsets
from tidelog.sources.logs import read_events
from tidelog.storage.outputs import write_table
from tidelog.storage.scratch import scratch_scope, stage

logger = logging.getLogger(__name__)


@scratch_scope()
def score_new_denials(
    spark: SparkSession,
    source: str,
    commits: str,
    output: str,
    log_name: str = "device_log",
) -> DataFrame:
    """Train a denial classifier on the committed events and score the uncommitted ones.

    Writes `output/model`, `output/scores`, and the model and baseline log loss to `output/quality`.
    """
    committed_df = offsets.get_committed_positions(
        offsets.read_commits(spark, commits), log_name
    )
    events_df = stage(
        read_events(spark, source).select(*HISTORY_INPUT_COLUMNS, "device_action")
    )
    history_df = with_history(events_df).select(
        *POSITION_COLUMNS, "device_id", *denials.INPUT_COLUMNS
    )
    examples_df = stage(offsets.with_unread_flag(history_df, committed_df))
    train_df = examples_df.filter(~F.col("unread"))
    unread_df = examples_df.filter("unread")

    denials.train_denial_model(train_df, f"{output}/model")
    scored_df = denials.score_denials(unread_df, f"{output}/model")
    _write_quality_metrics(denials.compare_with_baseline(train_df, scored_df), output)
    scores_df = scored_df.select(
        *POSITION_COLUMNS, "device_id", "is_denied", "denied_probability"
    )
    return write_table(scores_df, f"{output}/scores")


@scratch_scope()
def backtest_load_forecast(
    spark: SparkSession, source: str, output: str, held_out_ms: int = DAY_MS
) -> DataFrame:
    """Forecast each block's next-minute load over the last `held_out_ms`, training on earlier data.

    Writes `output/model`, `output/forecasts`, and the model and baseline error to `output/quality`.
    """
    features_df = stage(forecast.build_minute_features(read_events(spark, source)))
    train_cutoff_ms = features_df.agg(F.max("window_start") - held_out_ms).first()[0]
    is_training = F.col("window_start") <= train_cutoff_ms
    train_df = features_df.filter(is_training)

    forecast.train_load_model(train_df, f"{output}/model")
    forecasts_df = forecast.forecast_load(
        features_df.filter(~is_training), f"{output}/model"
    )
    _write_quality_metrics(
        forecast.compare_with_baseline(train_df, forecasts_df), output
    )
    columns = ("record_key", "window_start", "event_count", "next_count", "forecast")
    return write_table(forecasts_df.select(*columns), f"{output}/forecasts")


@scratch_scope()
def cluster_devices(
    spark: SparkSession, source: str, output: str, kinds: int = 4
) -> DataFrame:
    """Group devices into `kinds` clusters; writes `output/centres` and `output/devices`."""
    features_df = stage(behaviour.device_traits(read_events(spark, source)))
    behaviour.fit_centroids(features_df, f"{output}/centres", kinds)
    return write_table(
        behaviour.assign_clusters(features_df, f"{output}/centres"), f"{output}/devices"
    )


@scratch_scope()
def score_anomalies(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Score events against per-device baselines; writes `output/rhythms` and `output/scores`."""
    events_df = stage(read_events(spark, source).select(*HISTORY_INPUT_COLUMNS))
    observations_df = stage(anomalies.observe(with_history(events_df)))
    anomalies.fit_device_baselines(observations_df, f"{output}/rhythms")
    scores_df = anomalies.score_events(observations_df, f"{output}/rhythms")
    return write_table(scores_df, f"{output}/scores")


def _write_quality_metrics(metrics_df: DataFrame, output: str) -> None:
    logger.info(
        "%s: %s", output, write_table(metrics_df, f"{output}/quality").first().asDict()
    )
