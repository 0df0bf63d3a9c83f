"""Linear regression model that forecasts an active block's event count for the next minute.

Device traffic is bursty, so the best predictor is whether a burst is ongoing as the minute ends.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.functions.times import MINUTE_MS, SECOND_MS
from tidelog.operators.counts import aggregate_windows
from tidelog.reports.blocks import previous_hour_events
from tidelog.storage.outputs import save_model

_TRAILING_WINDOWS_MS = {
    f"last_{seconds}s_events": seconds * SECOND_MS for seconds in (30, 10, 3)
}
_FEATURES = (
    "event_count",
    "active_devices",
    *_TRAILING_WINDOWS_MS,
    "previous_hour_events",
)
_RIDGE_PENALTY = 0.01


def build_minute_features(events: DataFrame) -> DataFrame:
    """Compute end-of-minute features and the `next_count` label for each block's active minutes."""
    remaining_ms = MINUTE_MS - F.pmod("event_ms", F.lit(MINUTE_MS))
    minute_features = aggregate_windows(
        events,
        ["record_key"],
        MINUTE_MS,
        F.count("*").alias("event_count"),
        F.count_distinct("device_id").alias("active_devices"),
        *(
            F.count_if(remaining_ms <= window_ms).alias(name)
            for name, window_ms in _TRAILING_WINDOWS_MS.items()
        ),
    )
    block_window = Window.partitionBy("record_key").orderBy("window_start")
    next_count = F.sum("event_count").over(
        block_window.rangeBetween(MINUTE_MS, MINUTE_MS)
    )
    return minute_features.withColumns(
        {
            "previous_hour_events": previous_hour_events(),
            "next_count": F.coalesce(next_count, F.lit(0)),
        }
    )


def train_load_model(minute_features: DataFrame, path: str) -> None:
    """Fit and save the model."""
    # Two pseudo-observations with `next_count == event_count` keep the model defined without data.
    prior = minute_features.sparkSession.range(2, numPartitions=1).select(
        F.col("id").alias("event_count"), F.col("id").alias("next_count")
    )
    training_df = minute_features.select(*_FEATURES, "next_count").unionByName(
        prior, allowMissingColumns=True
    )
    regression = LinearRegression(labelCol="next_count", regParam=_RIDGE_PENALTY)
    save_model(
        minute_features.sparkSession,
        regression.fit(_with_feature_vector(training_df.fillna(0))),
        path,
    )


def forecast_load(minute_features: DataFrame, path: str) -> DataFrame:
    """Add the saved model's `forecast`, clipping negative predictions to zero."""
    predictions = LinearRegressionModel.load(path).transform(
        _with_feature_vector(minute_features)
    )
    forecast = F.greatest("prediction", F.lit(0.0))
    return predictions.select(*minute_features.columns, forecast.alias("forecast"))


def compare_with_baseline(training_df: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean squared error of the model and of a constant-ratio baseline."""
    ratio = training_df.agg(F.sum("next_count") / F.sum("event_count")).scalar()
    return forecasts.withColumn("baseline", F.col("event_count") * ratio).agg(
        F.count("*").alias("forecast_rows"),
        F.avg((F.col("forecast") - F.col("next_count")) ** 2).alias("model_error"),
        F.avg((F.col("baseline") - F.col("next_count")) ** 2).alias("baseline_error"),
    )


def _with_feature_vector(minute_features: DataFrame) -> DataFrame:
    return minute_features.withColumn("features", array_to_vector(F.array(*_FEATURES)))
