"""Variants of the open-item report that apply alternative business rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    min_by,
    rtrim,
    struct,
    when,
)

from duebook.functions.accounts import is_vendor
from duebook.functions.aging import days_overdue
from duebook.functions.dates import DEFAULT_BALANCE_DATE, DateLike, day
from duebook.functions.text import normalize_code
from duebook.operators.balances import vendor_balances
from duebook.operators.joins import stack
from duebook.operators.open_items import (
    RUNNING_BALANCE_INPUT_COLUMNS,
    find_open_items,
    find_open_documents,
)
from duebook.operators.routes import get_routes_with_balance
from duebook.plans.report.details import aging_report, build_detailed_items
from duebook.sources.books import Books, Source, open_books
from duebook.sources.schemas import (
    ACCOUNT_KEY,
    CODES,
    DEFAULT_LANGUAGE,
    DOCUMENTS,
    INVOICE_APPLICATION_CODE,
    LEDGER,
    ACCOUNT_MASTER,
    ACCOUNT_NAMES,
    PAYMENTS,
    PROFILES,
    Table,
)

# Text columns used in joins, filters or sort keys.
NORMALIZED_COLUMNS = frozenset(
    """account_id vendor_code reference_number application_code debit_reason_code process_code
    representative_id code lang_code""".split()
)


def open_items_customer_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return open items, evaluating both own and vendor documents against the customer balance."""
    books = open_books(spark, source)
    return find_open_items(
        books, routes=get_routes_with_balance(books, balance_of="customer_code")
    )


def books_as_of(books: Books, balance_date: DateLike) -> Books:
    """Exclude documents and payments dated after ``balance_date``, keeping undated rows.

    The ledger has no dates, so a reversing entry is added for each excluded row.
    """
    is_future_document = coalesce(
        col("transaction_date") > day(balance_date), lit(False)
    )
    is_future_payment = coalesce(col("payment_date") > day(balance_date), lit(False))
    ledger = stack(
        books.ledger,
        books.documents.filter(col("transaction_date") > day(balance_date)).select(
            *ACCOUNT_KEY, col("current_balance").alias("amount_credit")
        ),
        books.payments.filter(col("payment_date") > day(balance_date)).select(
            *ACCOUNT_KEY, col("amount").alias("amount_debit")
        ),
    )
    return books.replacing(
        {
            DOCUMENTS.name: books.documents.filter(~is_future_document),
            PAYMENTS.name: books.payments.filter(~is_future_payment),
            LEDGER.name: ledger,
        }
    )


def open_items_as_of(
    spark: SparkSession,
    source: Source,
    *,
    balance_date: DateLike = DEFAULT_BALANCE_DATE,
) -> DataFrame:
    """Return open items as of the end of ``balance_date``."""
    return find_open_items(books_as_of(open_books(spark, source), balance_date))


def aging_report_as_of(
    spark: SparkSession,
    source: Source,
    *,
    balance_date: DateLike = DEFAULT_BALANCE_DATE,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Return the full report at period close, excluding rows dated after ``balance_date``."""
    books = books_as_of(open_books(spark, source), balance_date)
    return aging_report(spark, books, balance_date=balance_date, language=language)


def normalize_books(books: Books) -> Books:
    """Return the books with codes and document numbers uppercased and trailing spaces trimmed.

    Account and code lookup rows are deduplicated by normalized key, keeping the row with the
    lowest original key.
    """

    def normalize_column(name: str) -> Column:
        if name not in NORMALIZED_COLUMNS:
            return col(name)
        # Keep the invoice application code in the canonical spelling that the library expects.
        source_conditions = {
            "application_code": lit(True),
            "code": col("code_set") == "source",
        }
        is_invoice = source_conditions.get(name, lit(False)) & (
            normalize_code(name) == INVOICE_APPLICATION_CODE.upper()
        )
        return (
            when(is_invoice, INVOICE_APPLICATION_CODE)
            .otherwise(normalize_code(name))
            .alias(name)
        )

    def read_normalized(table: Table) -> DataFrame:
        df = books.read(table)
        if table not in (ACCOUNT_MASTER, ACCOUNT_NAMES, PROFILES, CODES):
            return df.select(*map(normalize_column, df.columns))
        canonical_row = min_by(
            struct(*map(normalize_column, df.columns)), struct(*table.key)
        )
        return (
            df.groupBy(*map(normalize_column, table.key))
            .agg(canonical_row.alias("winner"))
            .select("winner.*")
        )

    return Books(read_normalized)


def open_items_collated(spark: SparkSession, source: Source) -> DataFrame:
    """Return open items, ignoring case and trailing spaces in account codes and document numbers.

    This matches the collation of many databases, and finds documents posted under a mistyped id.
    """
    return find_open_items(normalize_books(open_books(spark, source)))


def period_close_report(
    spark: SparkSession,
    source: Source,
    *,
    balance_date: DateLike = DEFAULT_BALANCE_DATE,
    language: str = DEFAULT_LANGUAGE,
    fold_codes: bool = True,
    as_of: bool = True,
    customer_balance: bool = True,
) -> DataFrame:
    """Return the full period-close report, with open amounts based on each customer's ledger.

    With ``fold_codes``, codes match regardless of case and trailing spaces; customer and
    salesperson codes are shown normalized and all other text as stored. With ``as_of``, rows dated
    after ``balance_date`` are excluded. With ``customer_balance``, a related vendor's documents are
    evaluated against the customer's balance. Disabling all three is equivalent to ``aging_report``.
    """
    books = open_books(spark, source)
    if as_of:
        books = books_as_of(books, balance_date)
    balance_key = "customer_code" if customer_balance else "account_id"
    if not fold_codes:
        return build_detailed_items(books, balance_date, language, balance_key)

    # A line of only spaces compares as empty, so it gets no separator, but its spaces are output.
    line_description = col("line_description")
    is_blank = rtrim(line_description) == ""
    whitespace = when(is_blank, line_description).otherwise("").alias("blanks")
    documents = books.documents.withColumns(
        {
            "stored": struct("reference_number", "application_code", whitespace),
            "line_description": when(is_blank, "").otherwise(line_description),
        }
    )
    books = normalize_books(books.replacing({DOCUMENTS.name: documents}))
    items = build_detailed_items(
        books, balance_date, language.upper().rstrip(" "), balance_key, "stored"
    )
    restored_columns = {
        name: col("stored")[name] for name in ("reference_number", "application_code")
    }
    restored_columns["description"] = concat("description", "stored.blanks")
    return items.withColumns(restored_columns).drop("stored")


def vendor_open_items(
    spark: SparkSession,
    source: Source,
    *,
    balance_date: DateLike = DEFAULT_BALANCE_DATE,
) -> DataFrame:
    """Return open payables: the latest documents that make up the balance owed to each vendor.

    Signs are reversed so that each vendor can be processed as if it were a customer.
    """
    books = open_books(spark, source)
    account_id = col("account_id")
    routes = (
        books.master.filter(is_vendor() & (account_id != ""))
        .join(vendor_balances(books.ledger), account_id == col("vendor_code"))
        .select(*ACCOUNT_KEY, "total_balance")
        .withColumns(
            {"customer_code": account_id, "total_balance": -col("total_balance")}
        )
        .filter(col("total_balance") > 0)
    )
    documents = (
        books.documents.filter(is_vendor())
        .select(*RUNNING_BALANCE_INPUT_COLUMNS, "payment_due_date")
        .withColumn("current_balance", -col("current_balance"))
    )
    return find_open_documents(
        documents, routes, documents.withColumn("customer_code", account_id)
    ).select(
        "transaction_id",
        account_id.alias("vendor_code"),
        days_overdue(day(balance_date)).alias("days_overdue"),
        col("current_balance").alias("payable_amount"),
        col("total_balance").alias("payable_balance"),
        col("running_balance").alias("running_payable"),
        col("remaining_invoice_balance").alias("remaining_payable"),
    )
