"""Reader for the table of user lookup requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REQUESTS_SCHEMA = "request_id bigint, store_name string, lookup_key string, from_ts timestamp, to_ts timestamp"

# Sentinel larger than any timestamp, but small enough to avoid arithmetic overflow.
_UNBOUNDED_MS = 2**60


def read_requests(spark: SparkSession, location: str, *store_names: str) -> DataFrame:
    """Read the requests for the given stores, with their time range as `from_ms` and `to_ms`.

    Both bounds are inclusive and never null. Resent requests are deduplicated.
    """
    return (
        spark.read.schema(REQUESTS_SCHEMA)
        .parquet(location)
        .filter(F.col("store_name").isin(*store_names))
        .select(
            "request_id",
            "store_name",
            "lookup_key",
            F.coalesce(F.unix_millis("from_ts"), F.lit(-_UNBOUNDED_MS)).alias(
                "from_ms"
            ),
            F.coalesce(F.unix_millis("to_ts"), F.lit(_UNBOUNDED_MS)).alias("to_ms"),
        )
        .distinct()
    )
