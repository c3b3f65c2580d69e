"""Customer balance history at entry, daily and monthly granularity."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    dayofmonth,
    explode,
    greatest,
    last_day,
    lead,
    lit,
    make_date,
    row_number,
    sequence,
    when,
)

from duebook.functions.accounts import is_customer
from duebook.functions.dates import DEFAULT_YEAR, day
from duebook.functions.money import as_total, or_zero, ratio, total
from duebook.operators.ordered import SkewAwareGroups, running_count, running_sum
from duebook.operators.settlement import build_customer_entries, is_document
from duebook.sources.books import Books, Source, open_books


def customer_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's documents and payments in date order, with a running balance."""
    books = open_books(spark, source)
    entries = build_customer_entries(books.documents, books.payments)
    lines = SkewAwareGroups.of(entries, ["account_id"], "entry_id").accumulate(
        entries.withColumn("entry_amount", or_zero("entry_amount")),
        ["entry_date", "entry_kind", "entry_id"],
        line_no=running_count(),
        balance_after=running_sum("entry_amount"),
    )
    return lines.select(
        "entry_kind",
        "entry_id",
        "account_id",
        "line_no",
        "entry_date",
        "entry_amount",
        as_total("balance_after").alias("balance_after"),
    )


def monthly_rollforward(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return monthly opening/closing balances, charges, credit notes and payments per customer."""
    amount = col("entry_amount")
    movements = {
        "charged_amount": when(is_document() & (amount > 0), amount),
        "credited_amount": when(is_document() & (amount < 0), -amount),
        "paid_amount": when(~is_document(), -amount),
    }
    entries = _get_entries_through_year(open_books(spark, source), year)
    return _aggregate_monthly_movements(entries, "account_id", year, movements).select(
        "account_id", "month_start", "opening_balance", *movements, "closing_balance"
    )


def days_sales_outstanding(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute days sales outstanding (DSO) per sales channel and month."""
    books = open_books(spark, source)
    accounts = books.master.filter(is_customer()).select(
        "account_id", "sales_channel_code"
    )
    entries = _get_entries_through_year(books, year).join(accounts, "account_id")
    # Add a placeholder entry per account so channels with no activity still appear in the report.
    entries = entries.unionByName(accounts, allowMissingColumns=True)
    billing = {"billed_amount": when(is_document(), col("entry_amount"))}
    dso = ratio("closing_balance", "billed_amount") * dayofmonth(
        last_day("month_start")
    )
    return _aggregate_monthly_movements(
        entries, "sales_channel_code", year, billing
    ).select(
        "sales_channel_code",
        "month_start",
        "billed_amount",
        "closing_balance",
        when(col("billed_amount") > 0, dso).alias("days_outstanding"),
    )


def customer_peak_exposure(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute each customer's peak and average end-of-day balance over all days of ``year``.

    Each balance is weighted by the days until the next entry, so inactive days need no rows.
    """
    year_start = date(year, 1, 1)
    next_year_start = date(year + 1, 1, 1)
    daily_changes = (
        _get_entries_through_year(open_books(spark, source), year)
        .groupBy("account_id", greatest("entry_date", day(year_start)).alias("since"))
        .agg(total("entry_amount").alias("change"))
    )
    date_window = Window.partitionBy("account_id").orderBy("since")
    valid_until = coalesce(lead("since").over(date_window), day(next_year_start))
    balances = daily_changes.select(
        "account_id",
        "since",
        F.sum("change").over(date_window).alias("balance"),
        datediff(valid_until, "since").alias("days"),
    ).withColumn("highest", F.max("balance").over(Window.partitionBy("account_id")))

    balance, days = col("balance"), col("days")
    days_in_year = (next_year_start - year_start).days
    account_stats = balances.groupBy("account_id", "highest").agg(
        F.min(when(balance == col("highest"), col("since"))).alias("highest_on"),
        F.min("since").alias("first_day"),
        ratio(F.sum(balance * days), lit(days_in_year)).alias("average_balance"),
        F.sum(when(balance > 0, days).otherwise(0)).cast("int").alias("days_in_debt"),
    )
    # An account opened during the year had a balance of 0 until then, which may be its peak.
    peaked_before_opening = (col("first_day") > day(year_start)) & (col("highest") <= 0)
    return account_stats.select(
        "account_id",
        as_total(when(peaked_before_opening, 0).otherwise(col("highest"))).alias(
            "peak_balance"
        ),
        when(peaked_before_opening, day(year_start))
        .otherwise(col("highest_on"))
        .alias("peak_date"),
        "average_balance",
        "days_in_debt",
    )


def _get_entries_through_year(books: Books, year: int) -> DataFrame:
    entries = build_customer_entries(books.documents, books.payments)
    return entries.filter(col("entry_date") <= day(date(year, 12, 31)))


def _aggregate_monthly_movements(
    entries: DataFrame, key: str, year: int, movements: dict[str, Column]
) -> DataFrame:
    """Compute ``movements`` and opening/closing balances per ``key`` for every month of ``year``.

    Earlier years are summed into month 0, so a key has at most thirteen rows in the window. Each
    active month is then exploded to fill the inactive months after it, and the first active month
    also fills those before it.
    """
    month = when(F.year("entry_date") == year, F.month("entry_date")).otherwise(0)
    measures = {"net_amount": col("entry_amount"), **movements}
    month_window = Window.partitionBy(key).orderBy("active_month")
    is_first = row_number().over(month_window) == 1
    active_months = (
        entries.groupBy(key, month.alias("active_month"))
        .agg(*(total(amount).alias(name) for name, amount in measures.items()))
        .withColumns(
            {
                "closing_balance": as_total(F.sum("net_amount").over(month_window)),
                "covers_from": when(is_first, 0).otherwise(col("active_month")),
                "covers_through": lead("active_month", 1, 13).over(month_window) - 1,
            }
        )
    )
    is_active = col("month") == col("active_month")
    is_before_opening = col("month") < col("active_month")
    return (
        active_months.withColumn(
            "month", explode(sequence("covers_from", "covers_through"))
        )
        .filter(col("month") > 0)
        .withColumns(
            {name: when(is_active, col(name)).otherwise(0) for name in measures}
        )
        .withColumn(
            "closing_balance",
            when(is_before_opening, 0).otherwise(col("closing_balance")),
        )
        .withColumn(
            "opening_balance", as_total(col("closing_balance") - col("net_amount"))
        )
        .withColumn("month_start", make_date(lit(year), "month", lit(1)))
    )
