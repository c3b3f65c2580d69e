"""Compute and apply change sets, in which each row is an upsert or a flagged delete by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct

from duebook.operators.joins import skew_join, stack

DELETED = "is_deleted"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key.

    Uses an aggregate so that partial aggregation reduces hot keys before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), order_by).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def apply_changes(df: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply upserts and deletes to ``df``. ``changes`` must have at most one row per key."""
    unchanged = skew_join(df, changes.select(*keys), keys, "left_anti")
    return stack(unchanged, changes.filter(~col(DELETED)).select(*df.columns))


def compute_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the change set from ``old`` to ``new``, with previous values in a ``before`` struct.

    Both inputs must have the same columns and be unique on ``keys``, which must be non-null.
    """
    values = struct(*(name for name in new.columns if name not in keys))
    return (
        old.select(*keys, values.alias("before"))
        .join(new.select(*keys, values.alias("after")), list(keys), "full")
        .filter(~col("before").eqNullSafe(col("after")))
        .select(*keys, "after.*", col("after").isNull().alias(DELETED), "before")
    )
