"""Clipping and scaling for numeric model features."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, greatest, least, lit, log2, signum, when


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip a value to the range ``[lower, upper]``, preserving nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(lower)), lit(upper)))


def signed_log_bucket(value: Column) -> Column:
    """Return an integer bucket on a log2 scale, preserving the value's sign."""
    return (signum(value) * ceil(log2(F.abs(value) + 1))).cast("int")
