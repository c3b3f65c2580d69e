"""Bloom filters for prefiltering a large table by key without shuffling it.

A filter sets one bit per key hash. Its size is bounded regardless of the number of keys, so it can
always be broadcast. It has no false negatives but may have false positives, so an exact match must
follow. Rows with equal keys, including null keys, always get the same result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Number of 64-bit cells. With a million keys, the false positive rate is 3%.
SIEVE_CELLS = 2**19


def build_bloom_filter(keys_df: DataFrame) -> DataFrame:
    """Build a Bloom filter from ``keys_df``, using all of its columns as the key."""
    cell, bit_mask = _cell_and_bit(keys_df.columns)
    return keys_df.groupBy(cell.alias("_cell")).agg(bit_or(bit_mask).alias("_bits"))


def flag_bloom_matches(
    df: DataFrame, bloom_filter: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true where ``key`` may be in ``bloom_filter``. Key types must match."""
    cell, bit_mask = _cell_and_bit(key)
    might_contain = coalesce(col("_bits").bitwiseAND(bit_mask) != 0, lit(False))
    joined = df.join(broadcast(bloom_filter), cell == col("_cell"), "left")
    return joined.withColumn(flag_col, might_contain).drop("_cell", "_bits")


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows whose key may be in ``keys_df``. Key column names and types must match."""
    cell, bit_mask = _cell_and_bit(keys_df.columns)
    might_contain = (cell == col("_cell")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(broadcast(build_bloom_filter(keys_df)), might_contain, "left_semi")


def _cell_and_bit(key: Sequence[str]) -> tuple[Column, Column]:
    key_hash = xxhash64(*key)
    bit_index = shiftrightunsigned(key_hash, 58).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    return pmod(key_hash, lit(SIEVE_CELLS)), bit_mask
