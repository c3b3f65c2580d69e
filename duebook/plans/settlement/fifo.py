"""Views of first-in, first-out (FIFO) settlement: by allocation, debt, credit and cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, trunc, when

from duebook.functions.aging import days_late
from duebook.functions.dates import calendar_months_between
from duebook.functions.money import AMOUNT, ratio, total
from duebook.operators.settlement import Settlement
from duebook.sources.books import Source, open_books


def fifo_payment_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Return the amount of each payment or credit note allocated to each debt, oldest first."""
    return (
        Settlement.of(open_books(spark, source)).allocations().drop("payment_due_date")
    )


def invoice_settlement(spark: SparkSession, source: Source) -> DataFrame:
    """Return each debt's status (open, partial or closed), settlement date and days late."""
    open_amount = col("open_amount")
    amount = col("amount")
    status = (
        when(open_amount == 0, "closed")
        .when(open_amount == amount, "open")
        .otherwise("partial")
    )
    debts = Settlement.of(open_books(spark, source)).debts()
    return debts.select(
        col("entry_id").alias("transaction_id"),
        "account_id",
        (amount - open_amount).cast(AMOUNT).alias("paid_amount"),
        open_amount,
        status.alias("status"),
        "settled_date",
        days_late(col("settled_date")).alias("days_late"),
    )


def unapplied_credits(spark: SparkSession, source: Source) -> DataFrame:
    """Return the payments and credit notes that remain after all of a customer's debts are paid."""
    return Settlement.of(open_books(spark, source)).unused_credits()


def collection_curve(
    spark: SparkSession, source: Source, *, months: int = 12
) -> DataFrame:
    """Return each monthly debt cohort's cumulative collection rate for months 0 to ``months``."""
    # An end point within a debt's interval, including the debt's own, belongs to its cohort.
    cohort_totals = (
        Settlement.of(open_books(spark, source))
        .end_points()
        .filter(col("debt").isNotNull())
        .groupBy(
            trunc("debt.entry_date", "month").alias("cohort_month"),
            calendar_months_between("credit.entry_date", "debt.entry_date").alias(
                "paid_after"
            ),
        )
        .agg(
            total("amount", col("is_debt")).alias("billed"),
            total("allocated_amount").alias("collected"),
        )
    )
    is_paid_by_month_end = col("paid_after") <= col("months_after")
    return (
        cohort_totals.withColumn("months_after", explode(sequence(lit(0), lit(months))))
        .groupBy("cohort_month", "months_after")
        .agg(
            total("billed").alias("billed_amount"),
            total("collected", is_paid_by_month_end).alias("collected_amount"),
        )
        .withColumn("collected_share", ratio("collected_amount", "billed_amount"))
    )
