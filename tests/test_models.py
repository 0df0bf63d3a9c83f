"""Test the models on held-out data and with little or no training data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import START_MS, Record, document, write_data_dir
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    run_sql_as_dicts,
)
from tidelog.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from tidelog.jobs import learning
from tidelog.models import behaviour
from tidelog.plans.blocks.queries import block_load_forecast
from tidelog.plans.dataset import get_table_path
from tidelog.plans.devices import queries


def test_denial_model_beats_baseline_on_new_events(spark, medium_data, tmp_path):
    source, commits = (
        get_table_path(medium_data, name) for name in ("device_log", "read_commits")
    )
    scored_df = learning.score_new_denials(spark, source, commits, str(tmp_path))

    denied, probability = np.array(
        scored_df.select("is_denied", "denied_probability").collect()
    ).T
    metrics = spark.read.parquet(f"{tmp_path}/quality").first()
    log_loss = -np.log(np.where(denied, probability, 1 - probability)).mean()
    assert metrics.model_log_loss == pytest.approx(log_loss)
    assert log_loss < metrics.baseline_log_loss


def test_labels_of_new_events_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(new_action):
        actions = ["ping", "ping", "denied", "ping", "denied", *[new_action] * 3]
        log = [
            Record(0, n, START_MS, "A", document("d", action=a))
            for n, a in enumerate(actions)
        ]
        commits = [("device_log", 0, 5, 0)]
        data_dir = write_data_dir(
            tmp_path / new_action, device_log=log, read_commits=commits
        )
        return sorted(
            queries.denied_action_model(spark, data_dir).drop("is_denied").collect()
        )

    assert compute_scores("ping") == compute_scores("denied")


@pytest.mark.parametrize("old_events", [0, 4], ids=["no training rows", "one class"])
def test_denial_probabilities_stay_strictly_between_0_and_1(
    spark, tmp_path, old_events
):
    log = [
        Record(0, n, START_MS + n, "A", document("d", action="ping")) for n in range(6)
    ]
    commits = [("device_log", 0, old_events, 0)]
    data_dir = write_data_dir(tmp_path, device_log=log, read_commits=commits)
    rows = queries.denied_action_model(spark, data_dir).collect()
    assert sorted(row.log_offset for row in rows) == list(range(old_events, 6))
    assert all(0 < row.denied_probability < 1 and not row.is_denied for row in rows)


def test_forecast_beats_baseline_on_last_day(spark, medium_data, tmp_path):
    source = get_table_path(medium_data, "device_log")
    forecast_df = learning.backtest_load_forecast(spark, source, str(tmp_path))
    actual, predicted = np.array(
        forecast_df.select("next_count", "forecast").collect()
    ).T
    metrics = spark.read.parquet(f"{tmp_path}/quality").first()
    assert metrics.model_error == pytest.approx(((predicted - actual) ** 2).mean())
    assert metrics.model_error < 0.9 * metrics.baseline_error


def test_forecast_covers_minute_windows_of_last_day(spark, awkward_data):
    counts = {row[:2]: row[3] for row in run_sql("key_count_windowed", awkward_data)[1]}
    latest_start = max(start for _, start in counts)
    expected = [
        (key, start, count, counts.get((key, start + MINUTE_MS), 0), True)
        for (key, start), count in counts.items()
        if start > latest_start - DAY_MS
    ]
    is_valid = F.col("forecast").between(0, 1e9)
    forecast_df = block_load_forecast(spark, awkward_data).withColumn(
        "forecast", is_valid
    )
    assert_same_rows(forecast_df, expected)


def test_forecast_without_training_rows_approximates_current_count(spark, tmp_path):
    log = [Record(0, n, START_MS, "A", document("d")) for n in range(5)]
    (row,) = block_load_forecast(
        spark, write_data_dir(tmp_path, device_log=log)
    ).collect()
    assert row.forecast == pytest.approx(5, rel=0.1)


@pytest.mark.parametrize("data", ["awkward_data", "medium_data"])
def test_devices_are_assigned_to_nearest_centroid(spark, request, data):
    data_dir = request.getfixturevalue(data)
    clustered_df = queries.device_behaviour_clusters(spark, data_dir)
    assert_matches_sql(clustered_df.drop("cluster_id"), "device_traits", data_dir)

    matrix = np.array(
        clustered_df.select(*behaviour.FEATURE_COLUMNS, "cluster_id").collect()
    )
    points = np.log(matrix[:, :-1])
    clusters = matrix[:, -1]
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (
        distances[np.arange(len(points)), clusters] <= distances.min(axis=1) + 0.01
    ).all()


def test_one_cluster_per_distinct_point_when_fewer_than_k(spark, tmp_path):
    log = [
        Record(0, n, START_MS, "A", document(device)) for n, device in enumerate("abcc")
    ]
    data_dir = write_data_dir(tmp_path, device_log=log)
    clustered_df = queries.device_behaviour_clusters(spark, data_dir)
    assert_same_rows(
        clustered_df.select("device_id", "cluster_id"), [("a", 0), ("b", 0), ("c", 1)]
    )


def test_anomalies_are_relative_to_per_device_baseline(spark, tmp_path):
    device_gaps = {"quick": [2 * MINUTE_MS] * 80, "slow": [5 * HOUR_MS] * 80}
    device_gaps["quick"][40], device_gaps["slow"][60] = 5 * HOUR_MS, 2 * MINUTE_MS
    log = [
        Record(partition, n, START_MS + sum(gaps[: n + 1]), "A", document(device))
        for partition, (device, gaps) in enumerate(device_gaps.items())
        for n in range(len(gaps))
    ]
    scores_df = queries.device_anomaly_scores(
        spark, write_data_dir(tmp_path, device_log=log)
    )
    anomalies_df = scores_df.filter("is_anomaly").select("device_id", "log_offset")
    assert_same_rows(anomalies_df, [("quick", 40), ("slow", 60)])


def test_every_event_gets_a_finite_anomaly_score(spark, awkward_data, tiny_slices):
    scores_df = queries.device_anomaly_scores(spark, awkward_data)
    valid_df = scores_df.filter(F.col("anomaly_score").between(0, 1e3))
    events = run_sql_as_dicts("device_events", awkward_data)
    expected = [(event["log_partition"], event["log_offset"]) for event in events]
    assert_same_rows(valid_df.select("log_partition", "log_offset"), expected)
