"""Point-in-time aging, reconstructed from dated documents and payments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    greatest,
    when,
)

from duebook.functions.aging import aging_bucket, bucket_totals
from duebook.functions.dates import (
    DEFAULT_BALANCE_DATE,
    DEFAULT_YEAR,
    DateLike,
    day,
    month_end,
)
from duebook.functions.money import ratio, total
from duebook.operators.settlement import Settlement
from duebook.sources.books import Source, open_books


def month_end_aging_history(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each customer's aging buckets at every month end of ``year`` with open debts."""
    month_ends = [month_end(year, month) for month in range(1, 13)]
    return (
        Settlement.of(open_books(spark, source), through=month_ends[-1])
        .open_on(month_ends)
        .withColumn("bucket", aging_bucket(col("open_on")))
        .groupBy("account_id", col("open_on").alias("month_end"))
        .agg(
            *bucket_totals("open_amount"),
            total("open_amount").alias("open_amount"),
            count("*").alias("open_count"),
        )
    )


def aging_roll_rates(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute roll rates between aging buckets from each month end of ``year`` to the next."""
    month_ends = [month_end(year, month) for month in range(1, 14)]
    still_open = col("follow_up_amount") > 0
    to_bucket = when(still_open, aging_bucket(col("follow_up_on"))).otherwise("settled")
    starting_amount = F.sum("from_amount").over(
        Window.partitionBy("month_end", "from_bucket")
    )
    return (
        Settlement.of(open_books(spark, source), through=month_ends[-1])
        .open_on(month_ends[:-1], follow_ups=month_ends[1:])
        .groupBy(
            col("open_on").alias("month_end"),
            aging_bucket(col("open_on")).alias("from_bucket"),
            to_bucket.alias("to_bucket"),
        )
        .agg(
            count("*").alias("debt_count"),
            total("open_amount").alias("from_amount"),
            total("follow_up_amount").alias("to_amount"),
        )
        .withColumn("roll_rate", ratio("to_amount", starting_amount))
    )


def overdue_spells(
    spark: SparkSession,
    source: Source,
    *,
    balance_date: DateLike = DEFAULT_BALANCE_DATE
) -> DataFrame:
    """Return each customer's contiguous periods with overdue debt, through ``balance_date``.

    Debts that become overdue on the same day are pre-aggregated, so the windows that merge the
    intervals process at most one row per account and day, regardless of the number of debts.
    """
    as_of_date = day(balance_date)
    periods = (
        Settlement.of(open_books(spark, source), through=balance_date)
        .debts()
        .filter(col("payment_due_date").isNotNull())
        .select(
            "account_id",
            greatest(date_add("payment_due_date", 1), "entry_date").alias("first_day"),
            coalesce(date_sub("settled_date", 1), as_of_date).alias("last_day"),
        )
        .filter(col("first_day") <= col("last_day"))
        .groupBy("account_id", "first_day")
        .agg(F.max("last_day").alias("last_day"), count("*").alias("debt_count"))
    )
    date_window = Window.partitionBy("account_id").orderBy("first_day")
    max_previous_end = F.max("last_day").over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spell_start = F.min("first_day")
    spell_end = F.max("last_day")
    return (
        periods.withColumn("after_break", datediff("first_day", max_previous_end) > 1)
        .withColumn("spell_no", count_if("after_break").over(date_window))
        .groupBy("account_id", "spell_no")
        .agg(
            spell_start.alias("spell_start"),
            spell_end.alias("spell_end"),
            (datediff(spell_end, spell_start) + 1).alias("spell_days"),
            F.sum("debt_count").alias("debt_count"),
            (spell_end == as_of_date).alias("ongoing"),
        )
        .drop("spell_no")
    )
