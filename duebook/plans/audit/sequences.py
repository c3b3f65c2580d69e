"""Audit tests that process documents in posting or invoice number order.

These partition by company or number series, or not at all. With so few groups, any realistic data
volume requires splitting each group into slices.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, greatest, lit

from duebook.functions.accounts import is_customer, is_invoice
from duebook.functions.money import as_total, floor_divide
from duebook.operators.ordered import SkewAwareGroups, preceding_max, running_sum
from duebook.sources.books import Source, open_books

# An invoice number is a series prefix (three uppercase letters and a year) followed by nine digits.
INVOICE_NUMBER_PATTERN = r"\A[A-Z]{3}[0-9]{13}\z"
SERIES_LENGTH = 7
NUMBER_LENGTH = 9


def backdated_postings(
    spark: SparkSession, source: Source, *, tolerated_days: int = 30
) -> DataFrame:
    """Return documents backdated by more than ``tolerated_days`` (cutoff test).

    Each document is compared with the latest transaction date its company had already posted.
    """
    documents = open_books(spark, source).documents.filter(
        col("transaction_date").isNotNull()
    )
    return (
        SkewAwareGroups.of(documents, ["company_code"], "transaction_id")
        .accumulate(
            documents, ["transaction_id"], books_date=preceding_max("transaction_date")
        )
        .select(
            "transaction_id",
            "company_code",
            "transaction_date",
            "books_date",
            datediff("books_date", "transaction_date").alias("days_back"),
            "current_balance",
        )
        .filter(col("days_back") > tolerated_days)
    )


def invoice_number_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ranges of missing numbers within each invoice series (completeness test)."""
    reference = col("reference_number")
    invoices = (
        open_books(spark, source)
        .documents.filter(is_invoice() & reference.rlike(INVOICE_NUMBER_PATTERN))
        .select(
            "transaction_id",
            reference.substr(1, SERIES_LENGTH).alias("series"),
            reference.substr(SERIES_LENGTH + 1, NUMBER_LENGTH)
            .try_cast("bigint")
            .alias("number"),
        )
    )
    number = col("number")
    previous = col("previous")
    return (
        SkewAwareGroups.of(invoices, ["series"], "transaction_id")
        .accumulate(
            invoices, ["number", "transaction_id"], previous=preceding_max(number)
        )
        .select(
            "series",
            (previous + 1).alias("first_missing"),
            (number - 1).alias("last_missing"),
            (number - previous - 1).alias("missing_count"),
        )
        .filter(col("missing_count") > 0)
    )


def monetary_unit_sample(
    spark: SparkSession,
    source: Source,
    *,
    start: Decimal = Decimal("125000.00"),
    interval: Decimal = Decimal("250000.00"),
) -> DataFrame:
    """Select a deterministic monetary unit sample of customer charges.

    Charges are accumulated in posting order and selected if they span a selection point. The first
    point is at ``start``, with another every ``interval`` after it.
    """
    charges = (
        open_books(spark, source)
        .documents.filter(is_customer() & (col("amount_debit") > 0))
        .select("transaction_id", "account_id", "amount_debit")
    )
    cumulative = col("cumulative_amount")
    amount = col("amount_debit")
    interval_offset = (cumulative - lit(start)) % lit(interval)

    def count_selection_points(upper_bound: Column) -> Column:
        return greatest(
            floor_divide(upper_bound - lit(start), lit(interval)) + 1, lit(0)
        )

    hit_count = count_selection_points(cumulative) - count_selection_points(
        cumulative - amount
    )
    return (
        SkewAwareGroups.single(charges, "transaction_id")
        .accumulate(charges, ["transaction_id"], cumulative_amount=running_sum(amount))
        .filter((cumulative >= lit(start)) & (interval_offset < amount))
        .withColumns(
            {"cumulative_amount": as_total(cumulative), "hit_count": hit_count}
        )
    )
