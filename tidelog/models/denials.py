"""Logistic regression model that predicts an event's denial probability from its history."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.times import HOUR_MS, MINUTE_MS
from tidelog.storage.outputs import save_model

INPUT_COLUMNS = (
    "device_action",
    "device_count",
    "block_count",
    "event_ms",
    "last_seen_ms",
)

# Bucket boundaries for `device_count`. The bucket is the baseline model's only feature.
_ACTIVITY_THRESHOLDS = (5, 10)

# L2 regularization strength as a pseudo-count of events. Its effect decreases with more data.
_PRIOR_EVENTS = 10.0
_MIN_PROBABILITY = 1e-6


def train_denial_model(history: DataFrame, path: str) -> None:
    """Fit and save the model, first aggregating identical training examples into weighted rows."""
    label = _is_denied().cast("double").alias("label")
    weighted_examples = history.groupBy(
        F.array(*_features()).alias("features"), label
    ).count()
    # One pseudo-observation per class keeps the model defined when there are no events or denials.
    prior = history.sparkSession.range(2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), len(_features())),
        F.col("id").cast("double"),
        F.lit(1),
    )
    training_df = weighted_examples.union(prior).withColumn(
        "features", array_to_vector(F.col("features"))
    )
    regression = LogisticRegression(
        weightCol="count", regParam=_PRIOR_EVENTS / (history.count() + 2), tol=1e-4
    )
    save_model(history.sparkSession, regression.fit(training_df), path)


def score_denials(history: DataFrame, path: str) -> DataFrame:
    """Add `is_denied` and the saved model's `denied_probability`, which ignores `device_action`."""
    model = LogisticRegressionModel.load(path)
    scored_df = model.transform(
        history.withColumn("features", array_to_vector(F.array(*_features())))
    )
    probability = vector_to_array(F.col("probability"))[1]
    min_probability = F.lit(_MIN_PROBABILITY)
    clipped_probability = F.least(
        F.greatest(probability, min_probability), 1 - min_probability
    )
    return scored_df.select(
        *history.columns,
        _is_denied().alias("is_denied"),
        clipped_probability.alias("denied_probability")
    )


def compare_with_baseline(training_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Return one row comparing log loss on `scored_df`: the model vs. per-bucket denial rates."""
    bucket = sum(
        (F.col("device_count") >= threshold).cast("int")
        for threshold in _ACTIVITY_THRESHOLDS
    )
    smoothed_rates = [
        (F.count_if((bucket == n) & _is_denied()) + 1) / (F.count_if(bucket == n) + 2)
        for n in range(len(_ACTIVITY_THRESHOLDS) + 1)
    ]
    denial_rates = training_df.agg(F.array(*smoothed_rates)).scalar()
    return scored_df.withColumn("baseline", F.get(denial_rates, bucket)).agg(
        F.count("*").alias("scored_events"),
        _log_loss(F.col("denied_probability")).alias("model_log_loss"),
        _log_loss(F.col("baseline")).alias("baseline_log_loss"),
    )


def _features() -> list[Column]:
    """Build the feature columns, flooring log values to one decimal place to bound cardinality."""
    device_count = F.col("device_count")
    gap_ms = F.abs(F.col("event_ms").cast("double") - F.col("last_seen_ms"))
    numeric_features = (
        device_count,
        F.col("block_count"),
        F.least(gap_ms, F.lit(HOUR_MS)),
    )
    # A zero count for a recently seen device means expiry or a new window reset it mid-burst.
    is_reset_mid_burst = (device_count == 0) & (gap_ms < MINUTE_MS // 10)
    flags = (
        *(device_count >= threshold for threshold in _ACTIVITY_THRESHOLDS),
        is_reset_mid_burst,
    )
    return [
        *(F.floor(F.log1p(feature) * 10) / 10 for feature in numeric_features),
        *(flag.cast("double") for flag in flags),
    ]


def _is_denied() -> Column:
    return F.col("device_action").eqNullSafe("denied")


def _log_loss(probability: Column) -> Column:
    return -F.avg(
        F.log(F.when(F.col("is_denied"), probability).otherwise(1 - probability))
    )
