"""Read positions: the next offset to read in each partition of a log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS_SCHEMA = (
    "log_name string, log_partition bigint, next_offset bigint, commit_ts timestamp"
)
POSITIONS_SCHEMA = "log_partition bigint, next_offset bigint"

# Maximum positions to push down as a filter so the scan can skip files. Larger sets use a join.
MAX_FILTER_POSITIONS = 512


def read_commits(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(COMMITS_SCHEMA).parquet(location)


def get_max_positions(positions: DataFrame) -> DataFrame:
    """Return the maximum `next_offset` for each partition."""
    return positions.groupBy("log_partition").agg(
        F.max("next_offset").alias("next_offset")
    )


def get_committed_positions(commits: DataFrame, log_name: str) -> DataFrame:
    """Return the committed positions for a log. Partitions without a commit are omitted."""
    return get_max_positions(commits.filter(F.col("log_name") == log_name))


def get_end_positions(records: DataFrame) -> DataFrame:
    """Return the end position (last offset + 1) of each partition."""
    return get_max_positions(records.withColumn("next_offset", F.col("log_offset") + 1))


def filter_before_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the records before their partition's position."""
    return with_unread_flag(records, positions).filter(~F.col("unread")).drop("unread")


def filter_from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each partition's records from its position onward, or all if it has no position."""
    return with_unread_flag(records, positions).filter("unread").drop("unread")


def with_unread_flag(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Add an `unread` column, which is false for records before their partition's position."""
    positions = positions.select("log_partition", "next_offset")
    rows = positions.limit(MAX_FILTER_POSITIONS + 1).collect()
    if len(rows) <= MAX_FILTER_POSITIONS:
        is_read = _balanced_or(
            [F.expr(f"log_partition = {p} AND log_offset < {end}") for p, end in rows]
        )
        return records.withColumn("unread", ~is_read)
    unread = F.coalesce(F.col("log_offset") >= F.col("next_offset"), F.lit(True))
    return records.join(positions, "log_partition", "left").select(
        *records.columns, unread.alias("unread")
    )


def _balanced_or(conditions: list[Column]) -> Column:
    """Combine conditions with OR in a balanced tree, since a long chain overflows the stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return _balanced_or(conditions[:middle]) | _balanced_or(conditions[middle:])
