"""A distributed Bloom filter, stored as a DataFrame so it can scale beyond a single machine.

All bits for a value map to one 64-bit cell (a blocked Bloom filter; Putze, Sanders and Singler,
2007). Building the filter therefore takes one aggregation, and testing membership takes one join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Allocating 16 bits per value and setting 6 gives a false positive rate of about 0.4%.
_VALUES_PER_CELL = 4
_BITS_PER_VALUE = 6


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a filter (`cell`, `bits`, `cell_count`) from distinct values, sized by their count."""
    cell_count = F.lit(df.count() // _VALUES_PER_CELL + 1).cast("bigint")
    return (
        df.groupBy(_cell_index(column, cell_count).alias("cell"))
        .agg(F.bit_or(_bit_mask(column)).alias("bits"))
        .withColumn("cell_count", cell_count)
    )


def with_membership(
    df: DataFrame, column: str, bloom_filter: DataFrame, output_column: str
) -> DataFrame:
    """Add a membership flag to distinct values. False positives can occur, but not false negatives."""
    first_row = bloom_filter.select("cell_count").first()
    if first_row is None:
        return df.withColumn(output_column, F.lit(False))
    missing_bits = _bit_mask(column).bitwiseAND(
        F.bitwise_not(F.coalesce("bits", F.lit(0)))
    )
    return df.join(
        bloom_filter,
        _cell_index(column, F.lit(first_row.cell_count)) == F.col("cell"),
        "left",
    ).select(*df.columns, (missing_bits == 0).alias(output_column))


def _cell_index(column: str, cell_count: Column) -> Column:
    return F.pmod(F.xxhash64(column), cell_count)


def _bit_mask(column: str) -> Column:
    """Build the value's cell bitmask, taking each bit position from six bits of a second hash."""
    position_hash = F.xxhash64(column, F.lit(1))
    one = F.lit(1).cast("bigint")
    bits = (
        F.call_function(
            "shiftleft",
            one,
            F.shiftright(position_hash, 6 * n).bitwiseAND(63).cast("int"),
        )
        for n in range(_BITS_PER_VALUE)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
