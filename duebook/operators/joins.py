"""Join and union helpers that keep partitions balanced under key skew."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from duebook.session import get_shuffle_partitions

# Hot key splits are this many times smaller than a partition, as several may hash to the same one.
SPLITS_PER_PARTITION = 8


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR."""
    return reduce(operator.or_, conditions)


def stack(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup`` aggregated by ``keys``, using null-safe equality.

    Adaptive query execution splits a skewed join partition only if both inputs come directly from
    a shuffle and no downstream step relies on the join's partitioning. A plain equi-join to an
    aggregate on the same keys reuses the aggregate's shuffle, which leaves the hot key in one
    task. Null-safe keys are hashed differently, so the join gets its own shuffles.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    size: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a ``skew_join`` that salts hot keys based on row count, regardless of size in bytes.

    ``lookup`` has one row per key, and its ``size`` column counts the ``rows`` with that key. It is
    read several times, so it should be materialized. Rows with a hot key are salted by a hash of
    their ``spread_by`` columns, and the lookup row is replicated for each salt. The broadcast list
    of hot keys has at most ``SPLITS_PER_PARTITION`` entries per shuffle partition.
    """
    total_rows = lookup.agg(F.sum(size)).first()[0] or 0
    split_size = (
        total_rows // (SPLITS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession))
        + 1
    )
    key_hash = xxhash64(*keys)
    hot_keys = (
        lookup.filter(col(size) > split_size)
        .groupBy(key_hash.alias("_hot"))
        .agg(ceil(F.max(size) / split_size).alias("_pieces"))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(broadcast(hot_keys), key_hash == col("_hot"), "left")
        return joined.withColumn("_salt", salt).drop("_hot", "_pieces")

    num_splits = coalesce("_pieces", lit(1))
    salted_rows = add_salt(rows, pmod(xxhash64(*spread_by), num_splits))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_splits - 1)))
    return skew_join(salted_rows, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )
