"""Anomaly detection for events, using per-device baselines.

A device's baseline is the mean and standard deviation of two log-scaled signals: the time since its
previous event, and its running event count in the window. Baselines are shrunk toward a fleet-wide
prior, which compensates for short histories and is the fallback for unseen devices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.columns import POSITION_COLUMNS
from tidelog.operators.skew import skew_join
from tidelog.storage.outputs import write_table

# Weight of the fleet-wide prior, as a pseudo-count of device events.
_FLEET_PRIOR_WEIGHT = 5

# Prevents minor jitter from being flagged as anomalous when the fleet's variance is near zero.
_MIN_STDDEV = 0.1


def fit_device_baselines(observations: DataFrame, path: str) -> None:
    """Save each signal's count, sum and sum of squares per device. The statistics are additive."""
    moments = [
        F.struct(
            F.count(signal).alias("count"),
            F.sum(signal).alias("sum"),
            F.sum(signal * signal).alias("squares"),
        ).alias(name)
        for name, signal in _signal_columns().items()
    ]
    write_table(observations.groupBy("device_id").agg(*moments), path)


def score_events(
    observations: DataFrame, path: str, threshold: float = 3.0
) -> DataFrame:
    """Compute z-scores for events against the saved device baselines.

    `pause_score` is high after an unusually long gap and low after an unusually short one.
    `burst_score` is high when the running event count is unusually large. `anomaly_score` is the
    greater of `abs(pause_score)` and `burst_score`, so small bursts are not anomalous.
    """
    baselines = observations.sparkSession.read.parquet(path)
    scores = {
        f"{name}_score": _z_score(signal, name, baselines)
        for name, signal in _signal_columns().items()
    }
    return (
        skew_join(observations, baselines, ["device_id"], POSITION_COLUMNS, "left")
        .withColumns(scores)
        .withColumn("anomaly_score", F.greatest(F.abs("pause_score"), "burst_score"))
        .select(
            *observations.columns,
            *scores,
            "anomaly_score",
            (F.col("anomaly_score") >= threshold).alias("is_anomaly"),
        )
    )


def observe(history: DataFrame) -> DataFrame:
    """Extract the model inputs: `gap_ms` (null for a device's first event) and `burst_count`.

    The count ignores window expiry, so bursts of late events are still detected.
    """
    return history.select(
        *POSITION_COLUMNS,
        "device_id",
        "event_ms",
        (F.col("event_ms") - F.col("previous_ms")).alias("gap_ms"),
        F.col("full_device_count").alias("burst_count"),
    )


def _signal_columns() -> dict[str, Column]:
    return {"pause": F.log1p(F.abs("gap_ms")), "burst": F.log1p("burst_count")}


def _z_score(signal: Column, name: str, baselines: DataFrame) -> Column:
    """Return the signal's z-score against the smoothed device baseline, or 0 for a null signal."""
    count, total, sum_squares = (
        F.coalesce(F.col(name)[moment], F.lit(0))
        for moment in ("count", "sum", "squares")
    )
    sum_squared_deviations = F.coalesce(
        sum_squares - F.try_divide(total * total, count), F.lit(0)
    )
    degrees_of_freedom = F.greatest(count - 1, F.lit(0))
    fleet_mean, fleet_variance = (
        baselines.agg(
            F.try_divide(F.sum(total), F.sum(count)).alias("mean"),
            F.try_divide(
                F.sum(sum_squared_deviations), F.sum(degrees_of_freedom)
            ).alias("variance"),
        )
        .fillna(0.0)
        .first()
    )
    mean = (total + _FLEET_PRIOR_WEIGHT * fleet_mean) / (count + _FLEET_PRIOR_WEIGHT)
    variance = (sum_squared_deviations + _FLEET_PRIOR_WEIGHT * fleet_variance) / (
        degrees_of_freedom + _FLEET_PRIOR_WEIGHT
    )
    stddev = F.sqrt(F.greatest(variance, F.lit(_MIN_STDDEV**2)))
    return F.coalesce((signal - mean) / stddev, F.lit(0.0))
