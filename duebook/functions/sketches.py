"""Fixed-size sketches that can be merged across tasks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    spark_partition_id,
    when,
    xxhash64,
)

# 2**14 registers estimate a distinct count with a standard error below 1%.
SKETCH_PRECISION = 14

MERGE_GROUPS = 1024


def merge_group() -> Column:
    """Return a grouping key for merging a table's sketches in a two-stage aggregation.

    Without a key, a single task would have to fetch and merge the sketches from every scan task.
    """
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def distinct_sketch(column: str) -> Column:
    """Aggregate the column's non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch supports few input types and skips empty strings.
    """
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, SKETCH_PRECISION)
