"""The full aging report and the descriptive columns it adds to open items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from duebook.functions.aging import days_overdue
from duebook.functions.dates import DEFAULT_BALANCE_DATE, DateLike, day
from duebook.functions.money import AMOUNT, TOTAL
from duebook.operators.joins import skew_join
from duebook.operators.lookups import (
    ACCOUNT_DETAILS,
    get_account_details,
    get_latest_assignments,
    with_descriptions,
)
from duebook.operators.open_items import find_open_items
from duebook.operators.routes import OWN_SECTION, get_routes_with_balance
from duebook.sources.books import Books, Source, open_books
from duebook.sources.schemas import (
    ACCOUNT_KEY,
    CUSTOMER_TYPE_CODE,
    DATE,
    DEFAULT_LANGUAGE,
    INT,
    TEXT,
    VENDOR_TYPE_CODE,
    Table,
)

# The report schema, in output column order.
REPORT = Table(
    "aging_report",
    {
        "customer_code": TEXT,
        "customer_description": TEXT,
        "company_code": TEXT,
        "office_code": TEXT,
        "transaction_date": DATE,
        "reference_number": TEXT,
        "ref_number": TEXT,
        "payment_due_date": DATE,
        "days_overdue": INT,
        "description": TEXT,
        "amount_debit": AMOUNT,
        "current_balance": AMOUNT,
        "total_balance": TOTAL,
        **ACCOUNT_DETAILS,
        "application_code": TEXT,
        "application_description": TEXT,
        "running_balance": TOTAL,
        "remaining_invoice_balance": TOTAL,
    },
)

_DOCUMENT_DETAILS = (
    "account_id",
    "company_code",
    "office_code",
    "ref_number",
    "payment_due_date",
    "application_id",
    "application_code",
    "debit_reason_code",
    "line_description",
    "amount_debit",
)


def aging_report(
    spark: SparkSession,
    source: Source,
    *,
    balance_date: DateLike = DEFAULT_BALANCE_DATE,
    language: str = DEFAULT_LANGUAGE,
    balance_of: str = "account_id",
) -> DataFrame:
    """Return open items with their open amount, days to due date, descriptions and account details.

    ``balance_date`` (``yyyyMMdd``) only affects ``days_overdue``; to also exclude later rows, use
    ``period_close_report``. A vendor's document is listed under the related customer's code, but
    with the vendor's name and details. With ``balance_of="customer_code"`` it is also evaluated
    against that customer's balance.

    Details are joined last, so only open documents are enriched and the sort stays narrow.
    """
    return build_detailed_items(
        open_books(spark, source), balance_date, language, balance_of
    )


def build_detailed_items(
    books: Books,
    balance_date: DateLike,
    language: str,
    balance_of: str,
    *extra_columns: str,
) -> DataFrame:
    """Build the ``aging_report`` rows, appending ``extra_columns`` from the documents."""
    routes = get_routes_with_balance(books, balance_of=balance_of)
    items = find_open_items(books, [*_DOCUMENT_DETAILS, *extra_columns], routes)
    account_type = when(col("section_no") == OWN_SECTION, CUSTOMER_TYPE_CODE).otherwise(
        VENDOR_TYPE_CODE
    )
    described_items = with_descriptions(items, books, language).withColumns(
        {
            "account_type_code": account_type,
            "days_overdue": days_overdue(day(balance_date)),
        }
    )
    enriched_items = skew_join(
        described_items, get_account_details(books, language), ACCOUNT_KEY, "left"
    )
    return enriched_items.select(*REPORT.columns, *extra_columns)


def account_enrichment(
    spark: SparkSession, source: Source, *, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Return one wide row per account: name, terms, salesperson, type, address and attributes."""
    return get_account_details(open_books(spark, source), language)


def current_salesperson(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's most recently assigned salesperson, among those in the lookup table."""
    return get_latest_assignments(open_books(spark, source))


def document_description(
    spark: SparkSession, source: Source, *, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Build each document's description from its invoice process, debit reason and line text."""
    books = open_books(spark, source)
    return with_descriptions(books.documents, books, language, rescan=True).select(
        "transaction_id", "description", "application_description"
    )
