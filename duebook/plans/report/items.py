"""Open items and the intermediate results that explain them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.functions.aging import days_overdue
from duebook.functions.dates import DEFAULT_BALANCE_DATE, DateLike, day
from duebook.functions.money import as_total, ratio
from duebook.operators.open_items import (
    ITEM_KEY,
    find_open_items,
    compute_running_balances,
)
from duebook.operators.routes import (
    OWN_SECTION,
    RELATED_SECTION,
    get_routes_with_balance,
)
from duebook.sources.books import Books, Source, open_books
from duebook.sources.schemas import ACCOUNT_KEY


def open_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return the documents left unpaid under FIFO settlement, with their open amounts.

    Section 1 holds a customer's own documents and section 2 those of related vendors. Each is
    evaluated against the ledger balance of its own account id.
    """
    return find_open_items(open_books(spark, source))


def running_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return all potentially open documents with a per-customer running balance, newest first."""
    return compute_running_balances(open_books(spark, source))


def partially_closed_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return open items only partly covered by the balance, with their paid and open amounts."""
    remaining = col("remaining_invoice_balance")
    return (
        open_items(spark, source)
        .filter(col("running_balance") > col("total_balance"))
        .select(
            *ITEM_KEY,
            "reference_number",
            "current_balance",
            remaining,
            as_total(col("current_balance") - remaining).alias("closed_amount"),
            ratio(remaining, "current_balance").alias("open_share"),
        )
    )


def customer_documents(
    spark: SparkSession,
    source: Source,
    *,
    balance_date: DateLike = DEFAULT_BALANCE_DATE
) -> DataFrame:
    """For each customer with a debit balance, return its own documents, paid or unpaid."""
    return _build_section(open_books(spark, source), OWN_SECTION, balance_date).drop(
        "account_id"
    )


def related_vendor_documents(
    spark: SparkSession,
    source: Source,
    *,
    balance_date: DateLike = DEFAULT_BALANCE_DATE
) -> DataFrame:
    """Return the vendor documents the report evaluates, paid or unpaid, per related customer."""
    documents = _build_section(open_books(spark, source), RELATED_SECTION, balance_date)
    return documents.withColumnRenamed("account_id", "vendor_code")


def _build_section(books: Books, section_no: int, balance_date: DateLike) -> DataFrame:
    routes = get_routes_with_balance(books).filter(col("section_no") == section_no)
    return books.documents.join(routes, list(ACCOUNT_KEY)).select(
        "transaction_id",
        "customer_code",
        "account_id",
        "transaction_date",
        "reference_number",
        "payment_due_date",
        days_overdue(day(balance_date)).alias("days_overdue"),
        "payment_term",
        "current_balance",
        "total_balance",
    )
