"""Broadcast join helpers that fall back to shuffle joins above a size threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators.skew import skew_join

# Maximum number of rows to collect to the driver, assuming a few numeric columns per row.
MAX_SMALL_ROWS = 200_000

# Maximum number of 8-byte key hashes to broadcast when prefiltering a scan.
MAX_BROADCAST_KEYS = 2_000_000


def collect_if_small(table: DataFrame) -> DataFrame | None:
    """Collect fixed-width rows into a local DataFrame, or return None if over `MAX_SMALL_ROWS`."""
    arrow_table = table.limit(MAX_SMALL_ROWS + 1).toArrow()
    return (
        table.sparkSession.createDataFrame(arrow_table)
        if arrow_table.num_rows <= MAX_SMALL_ROWS
        else None
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small, to avoid shuffling the other side of a join."""
    local_df = collect_if_small(table)
    return table if local_df is None else F.broadcast(local_df)


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Filter a large table to a superset of the rows that match `keys_df` on all of its columns.

    If the keys are few enough to broadcast, unmatched rows are dropped at the scan with no shuffle.
    Otherwise, the table's hot keys are split by `spread_by`, as in `skew_join`.
    """
    return _join_on_key_hash(table, keys_df, spread_by, "left_semi")


def exclude_by_keys(
    table: DataFrame, keys_df: DataFrame, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Return exactly the rows that `prefilter_by_keys` drops."""
    return _join_on_key_hash(table, keys_df, spread_by, "left_anti")


def _join_on_key_hash(
    table: DataFrame, keys_df: DataFrame, spread_by: Sequence[str], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*keys_df.columns).alias("_wanted")
    hashed_df = table.select("*", key_hash)
    key_hashes = keys_df.select(key_hash)
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        joined = hashed_df.join(F.broadcast(key_hashes), "_wanted", how)
    elif spread_by:
        joined = skew_join(
            hashed_df, key_hashes.distinct(), ["_wanted"], spread_by, how
        )
    else:
        joined = hashed_df.join(key_hashes.distinct(), "_wanted", how)
    return joined.select(table.columns)
