"""Lookups for names, descriptions, addresses and salespeople.

Every lookup has one row per key, even if its extract contains duplicates, so joining it never
duplicates or drops a document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    lit,
    row_number,
    when,
)

from duebook.functions.accounts import is_customer, is_invoice
from duebook.functions.dates import day
from duebook.functions.money import or_zero
from duebook.functions.text import or_empty
from duebook.operators.joins import skew_join, stack
from duebook.sources.books import Books
from duebook.sources.schemas import (
    ACCOUNT_KEY,
    ADDRESS_FIELDS,
    ATTRIBUTES,
    INT,
    INVOICE_APPLICATION_CODE,
    PAYMENT_METRICS,
    TEXT,
)

# The report's placeholder for a missing date, and its separator between description parts.
MISSING_DATE = "19000101"
SEPARATOR = " - "

ATTRIBUTE_COLUMNS = ("at_att01", "at_att02", "at_att03", "at_att04", "at_att05")
ACCOUNT_DETAILS = {
    "payment_term": INT,
    **PAYMENT_METRICS,
    "sales_channel_code": TEXT,
    "salesperson_code": TEXT,
    "salesperson_full_name": TEXT,
    "customer_type_code": INT,
    "customer_type_description": TEXT,
    **dict.fromkeys(ADDRESS_FIELDS + ATTRIBUTE_COLUMNS, TEXT),
}


def code_set(books: Books, name: str) -> DataFrame:
    """Return the entries of the code set ``name``."""
    return books.codes.filter(col("code_set") == name)


def _with_code_description(
    rows: DataFrame, entries: DataFrame, code: str, name: str
) -> DataFrame:
    """Add the description of the ``code`` column as ``name``; empty if not found in ``entries``."""
    descriptions = entries.select(
        col("code").alias("_code"), col("description").alias(name)
    )
    return (
        rows.join(descriptions, col(code).cast("string") == col("_code"), "left")
        .withColumn(name, or_empty(name))
        .drop("_code")
    )


def _get_localized_codes(books: Books, name: str, language: str) -> DataFrame:
    return code_set(books, name).filter(col("lang_code") == language)


def key_by_customer_code(accounts: DataFrame, *columns: str) -> DataFrame:
    """Filter a per-account table to customers and return ``customer_code`` and ``columns``."""
    return accounts.filter(is_customer()).select(
        col("account_id").alias("customer_code"), *columns
    )


def get_account_names(books: Books, language: str) -> DataFrame:
    """Return each account's ``account_name`` in ``language``."""
    localized_names = books.names.filter(col("lang_code") == language)
    return localized_names.select(*ACCOUNT_KEY, "account_name").distinct()


def get_profiles_with_address(books: Books, fields: Sequence[str]) -> DataFrame:
    """Return account profiles with ``fields`` from their default address, null if missing."""
    addresses = books.addresses.select("address_link_id", *fields).distinct()
    return skew_join(books.profiles, addresses, ["address_link_id"], "left")


def get_valid_assignments(books: Books) -> DataFrame:
    """Return assignments whose salesperson exists in the code set, with their full name."""
    salespeople = code_set(books, "salesperson").select(
        col("code").alias("salesperson_code"),
        or_empty("description").alias("salesperson_full_name"),
    )
    return (
        books.assignments.withColumnRenamed("representative_id", "salesperson_code")
        .join(salespeople, "salesperson_code")
        .select(*ACCOUNT_KEY, *salespeople.columns, "start_date")
    )


def get_latest_assignments(books: Books) -> DataFrame:
    """Return each account's latest valid assignment, breaking ties by lowest salesperson code."""
    latest_first = Window.partitionBy(*ACCOUNT_KEY).orderBy(
        desc("start_date"), "salesperson_code"
    )
    # Spark also applies the rank limit before the shuffle, so a large account cannot cause skew.
    return (
        get_valid_assignments(books)
        .withColumn("recency", row_number().over(latest_first))
        .filter(col("recency") == 1)
        .drop("recency")
    )


def get_account_details(books: Books, language: str) -> DataFrame:
    """Return each master account with its ``customer_description`` and ``ACCOUNT_DETAILS``."""
    accounts = books.master
    for lookup in (
        get_account_names(books, language).withColumnRenamed(
            "account_name", "customer_description"
        ),
        get_profiles_with_address(books, ADDRESS_FIELDS),
        get_latest_assignments(books),
    ):
        accounts = accounts.join(lookup, list(ACCOUNT_KEY), "left")
    customer_types = _get_localized_codes(books, "customer_type", language)
    text_columns = [
        "customer_description",
        "salesperson_code",
        "salesperson_full_name",
        *ADDRESS_FIELDS,
    ]
    return (
        _with_code_description(
            accounts, customer_types, "customer_type_code", "customer_type_description"
        )
        .fillna("", text_columns)
        .withColumns(
            {
                "average_day_debit": or_zero("average_day_debit"),
                "average_due_date_debit": coalesce(
                    "average_due_date_debit", day(MISSING_DATE)
                ),
            }
        )
        .withColumnsRenamed(dict(zip(ATTRIBUTES, ATTRIBUTE_COLUMNS)))
        .select(*ACCOUNT_KEY, "customer_description", *ACCOUNT_DETAILS)
    )


def with_process_text(rows: DataFrame, books: Books, language: str) -> DataFrame:
    """Add ``process_text``, the localized description of ``process_code``."""
    return _with_code_description(
        rows,
        _get_localized_codes(books, "process", language),
        "process_code",
        "process_text",
    )


def _references_header() -> Column:
    return is_invoice() & col("application_id").isNotNull()


def with_header(documents: DataFrame, books: Books, *columns: str) -> DataFrame:
    """Add ``columns`` from each invoice's header; null for non-invoices and missing headers."""
    # application_id references a header only for invoices. Other documents still use it as the join
    # key, falling back to transaction_id, because null keys would all hash to one partition.
    join_key = coalesce("application_id", "transaction_id")
    return documents.join(
        books.headers.select("invoice_header_id", *columns),
        _references_header() & (join_key == col("invoice_header_id")),
        "left",
    )


def with_descriptions(
    documents: DataFrame, books: Books, language: str, *, rescan: bool = False
) -> DataFrame:
    """Add each document's display ``description`` and its ``application_description``.

    With ``rescan``, only invoices are shuffled for the header join, and a second scan reads the
    other documents. Use it for materialized tables, not for inputs that would be computed twice.
    """
    reasons = _get_localized_codes(books, "debit_reason", language)
    sources = _get_localized_codes(books, "source", language)
    columns = (
        *documents.columns,
        _build_description().alias("description"),
        "application_description",
    )

    def add_descriptions(rows: DataFrame) -> DataFrame:
        return (
            rows.transform(with_process_text, books, language)
            .transform(
                _with_code_description, reasons, "debit_reason_code", "reason_text"
            )
            .transform(
                _with_code_description,
                sources,
                "application_code",
                "application_description",
            )
            .select(*columns)
        )

    if not rescan:
        return add_descriptions(with_header(documents, books, "process_code"))
    # All invoices share one application code; using a literal keeps it out of the shuffle.
    invoices = documents.filter(_references_header()).withColumn(
        "application_code", lit(INVOICE_APPLICATION_CODE)
    )
    other_documents = documents.filter(~_references_header().eqNullSafe(True))
    return stack(
        add_descriptions(with_header(invoices, books, "process_code")),
        add_descriptions(
            other_documents.withColumn("process_code", lit(None).cast(TEXT))
        ),
    )


def _build_description() -> Column:
    """Concatenate the process, reason and line text.

    A null code still adds a separator. A null line description makes the whole result null.
    """
    may_be_invoice = coalesce(is_invoice(), lit(True))
    has_reason = ~col("debit_reason_code").eqNullSafe("")
    line_text = col("line_description")
    prefix = concat_ws(
        "", "process_text", when(may_be_invoice & has_reason, SEPARATOR), "reason_text"
    )
    return when(line_text == "", prefix).otherwise(
        concat(prefix, lit(SEPARATOR), line_text)
    )
