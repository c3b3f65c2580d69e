"""Column expressions for days past due and aging buckets."""

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, when

from duebook.functions.money import total

# Inclusive upper limit of each bounded bucket, in days past due.
BUCKET_LIMITS = {"not_due": 0, "late_1_30": 30, "late_31_60": 60, "late_61_90": 90}
OLDEST_BUCKET = "late_over_90"
UNDATED_BUCKET = "no_due_date"
BUCKETS = (*BUCKET_LIMITS, OLDEST_BUCKET, UNDATED_BUCKET)

# A customer is delinquent if any debt is more than this many days past due.
DELINQUENT_DAYS = 90


def days_late(as_of: Column) -> Column:
    """Return the days from ``payment_due_date`` to ``as_of``, positive when overdue."""
    return datediff(as_of, "payment_due_date")


def days_overdue(as_of: Column) -> Column:
    """Return the days until the due date, as shown in the report: negative when overdue."""
    return datediff("payment_due_date", as_of)


def aging_bucket(as_of: Column) -> Column:
    """Return the aging bucket name for ``payment_due_date`` on the ``as_of`` date."""
    days_past_due = days_late(as_of)
    bucket = when(days_past_due.isNull(), UNDATED_BUCKET)
    for name, limit in BUCKET_LIMITS.items():
        bucket = bucket.when(days_past_due <= limit, name)
    return bucket.otherwise(OLDEST_BUCKET)


def bucket_totals(amount_col: str) -> list[Column]:
    """Return one sum of ``amount_col`` per aging bucket, based on the ``bucket`` column."""
    return [total(amount_col, col("bucket") == name).alias(name) for name in BUCKETS]
