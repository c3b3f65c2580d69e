"""Interest on late payment."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, datediff, least

from duebook.functions.aging import days_late
from duebook.functions.dates import DEFAULT_BALANCE_DATE, DateLike, day
from duebook.functions.money import as_total, total
from duebook.operators.joins import stack
from duebook.operators.settlement import Settlement
from duebook.sources.books import Source, open_books

DAYS_PER_YEAR = 365


def late_payment_interest(
    spark: SparkSession,
    source: Source,
    *,
    balance_date: DateLike = DEFAULT_BALANCE_DATE,
    yearly_rate: Decimal = Decimal("0.12"),
) -> DataFrame:
    """Compute simple interest per customer on amounts paid late or overdue on ``balance_date``.

    Credits settle the oldest debts first. Each portion of a debt accrues interest from the later of
    its due date and entry date until it is paid. A debt without a due date is never late. The
    interest is rounded half up to cents once per customer.
    """
    settlement = Settlement.of(open_books(spark, source), balance_date)
    as_of_date = day(balance_date)
    debt_key = ("account_id", "transaction_id")
    paid = settlement.allocations().select(
        *debt_key,
        col("allocated_amount").alias("paid"),
        col("days_to_credit").alias("age"),
        days_late(col("credit_date")).alias("days_late"),
    )
    unpaid = (
        settlement.debts()
        .filter(col("open_amount") > 0)
        .withColumnRenamed("entry_id", "transaction_id")
        .select(
            *debt_key,
            "open_amount",
            datediff(as_of_date, "entry_date").alias("age"),
            days_late(as_of_date).alias("days_late"),
        )
    )

    # Subtract the remainder before dividing to avoid double rounding in decimal division.
    numerator, denominator = Decimal(str(yearly_rate)).as_integer_ratio()
    divisor = 2 * DAYS_PER_YEAR * denominator
    amount_days = F.sum(coalesce("paid", "open_amount") * least("age", "days_late"))
    dividend = amount_days * (200 * numerator) + divisor // 2
    interest = (dividend - dividend % divisor) / (100 * divisor)
    return (
        stack(paid, unpaid)
        .filter((col("age") > 0) & (col("days_late") > 0))
        .groupBy("account_id")
        .agg(
            count_distinct("transaction_id").alias("late_debt_count"),
            total("paid").alias("paid_late_amount"),
            total("open_amount").alias("overdue_amount"),
            as_total(interest).alias("interest_amount"),
        )
    )
