"""Size- and skew-aware joins between a corpus and a lookup table aggregated from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.storage.scratch import stage

# Lookup table column holding the estimated number of corpus rows that match each key.
DEMAND_COLUMN = "demand"

MAX_BROADCAST_BYTES = 16 << 20

# Keys matching more rows than this are salted. The threshold rises to cap the number of hot keys.
ROWS_PER_SALT = 50_000
_MAX_HOT_KEYS = 100_000

_ROW_OVERHEAD_BYTES = 32


def is_hot_key_candidate() -> Column:
    """Return whether a key is frequent enough to salt. Only keys in the table can be salted."""
    return F.col(DEMAND_COLUMN) > ROWS_PER_SALT


class LookupTable:
    """A staged lookup table with one row per `key` and a `DEMAND_COLUMN`.

    The table is broadcast if its measured size allows, to avoid shuffling the corpus. Otherwise
    both sides are shuffled and hot keys are salted. Use a struct join key for null-safe matching.
    """

    def __init__(self, table: DataFrame, key: str):
        self.key = key
        self.table = stage(table)
        row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
        total_bytes, total_demand = self.table.agg(
            F.sum(row_bytes), F.sum(DEMAND_COLUMN)
        ).first()
        self.is_empty = total_bytes is None
        self._is_small = (total_bytes or 0) <= MAX_BROADCAST_BYTES
        self._rows_per_salt = max(ROWS_PER_SALT, (total_demand or 0) // _MAX_HOT_KEYS)

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join `df` to the table (inner, left, semi or anti), omitting its `DEMAND_COLUMN`."""
        if self._is_small:
            return df.join(F.broadcast(self.table.drop(DEMAND_COLUMN)), self.key, how)

        n_salts = F.greatest(
            F.ceil(F.col(DEMAND_COLUMN) / self._rows_per_salt), F.lit(1)
        )
        key_hash = F.xxhash64(self.key)
        hot_keys = self.table.filter(n_salts > 1).groupBy(key_hash.alias("_hot"))
        hot_keys = hot_keys.agg(F.max(n_salts).alias("_salts"))

        def with_salt_count(side_df: DataFrame) -> DataFrame:
            joined_df = side_df.join(
                F.broadcast(hot_keys), key_hash == F.col("_hot"), "left"
            )
            return joined_df.withColumn("_salts", F.coalesce("_salts", F.lit(1))).drop(
                "_hot"
            )

        # Salt by partition ID: it spreads out even identical rows and is stable across task
        # retries.
        salted_df = with_salt_count(df).withColumn(
            "_salts", F.spark_partition_id() % F.col("_salts")
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        replicated_df = with_salt_count(self.table.drop(DEMAND_COLUMN)).withColumn(
            "_salts", all_salts
        )
        return salted_df.join(replicated_df, [self.key, "_salts"], how).drop("_salts")
