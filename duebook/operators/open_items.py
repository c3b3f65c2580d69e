"""Open items under FIFO settlement, where payments clear the oldest documents first.

The outstanding balance must consist of the newest documents. Each customer's documents are summed
from newest to oldest, and each is open up to the part of the balance not covered by newer ones.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, least, lit, when

from duebook.functions.accounts import is_customer
from duebook.functions.aging import aging_bucket, days_late
from duebook.functions.dates import DateLike, day
from duebook.functions.money import TOTAL, as_total, or_zero
from duebook.operators.balances import debit_balances
from duebook.operators.changes import compute_changes
from duebook.operators.joins import skew_join, stack
from duebook.operators.ordered import SkewAwareGroups, running_sum
from duebook.operators.routes import (
    build_document_routes,
    get_routes_with_balance,
    get_candidate_listings,
)
from duebook.operators.skipping import since
from duebook.session import fits_one_task, run_concurrently
from duebook.sources.books import Books
from duebook.sources.schemas import ACCOUNT_KEY, DOCUMENTS, INT, TEXT, Table
from duebook.sources.workspace import materialize

# Documents are sorted by these columns, descending. Tied documents share one running total.
DOCUMENT_ORDER = ("transaction_date", "reference_number")
RUNNING_BALANCE_INPUT_COLUMNS = (
    "transaction_id",
    *ACCOUNT_KEY,
    *DOCUMENT_ORDER,
    "current_balance",
)

ITEM_KEY = ("customer_code", "section_no", "transaction_id")
RUNNING_BALANCE_COLUMNS = {
    "customer_code": TEXT,
    "section_no": INT,
    **DOCUMENTS.types_of("transaction_id", *DOCUMENT_ORDER, "current_balance"),
    "total_balance": TOTAL,
    "running_balance": TOTAL,
}
OPEN_ITEMS = Table(
    "open_items",
    {**RUNNING_BALANCE_COLUMNS, "remaining_invoice_balance": TOTAL},
    ITEM_KEY,
)


def compute_running_balances(books: Books) -> DataFrame:
    """Return each eligible document with its customer's newest-first ``running_balance``."""
    documents = books.documents.select(*RUNNING_BALANCE_INPUT_COLUMNS)
    result = apply_per_customer(
        documents,
        get_routes_with_balance(books),
        get_candidate_listings(books),
        _with_running_balance,
    )
    return result.select(*RUNNING_BALANCE_COLUMNS)


def find_open_items(
    books: Books, extra_columns: Sequence[str] = (), routes: DataFrame | None = None
) -> DataFrame:
    """The rows of ``running_balances`` that are open, with their ``remaining_invoice_balance``.

    ``carry`` names further document columns to keep. ``routes`` default to ``indebted_routes``.
    """
    if routes is None:
        routes = get_routes_with_balance(books)
    documents = books.documents.select(
        *dict.fromkeys([*RUNNING_BALANCE_INPUT_COLUMNS, *extra_columns])
    )
    items = find_open_documents(documents, routes, get_candidate_listings(books))
    return items.select(*OPEN_ITEMS.columns, *extra_columns)


def age_open_items(
    books: Books, balance_date: DateLike, *extra_columns: str
) -> DataFrame:
    """Return open items with ``open_amount``, ``days_late``, ``bucket`` and ``extra_columns``."""
    as_of_date = day(balance_date)
    return find_open_items(books, ["payment_due_date", *extra_columns]).select(
        "customer_code",
        "payment_due_date",
        *extra_columns,
        col("remaining_invoice_balance").alias("open_amount"),
        days_late(as_of_date).alias("days_late"),
        aging_bucket(as_of_date).alias("bucket"),
    )


def compute_open_item_changes(
    books: Books,
    balances: DataFrame,
    previous_items: DataFrame,
    changed_accounts: DataFrame,
    period_totals: DataFrame | None = None,
) -> DataFrame:
    """Return the change set that updates ``previous_items`` to match ``books`` and ``balances``.

    ``changed_accounts`` lists each ``account_id`` whose documents or balance may have changed. Only
    the customers these accounts are routed to are recomputed, and only as far back as they may have
    open items. That cutoff can be derived from ``period_totals`` instead of the documents: each row
    sums an account's documents of one sign in one period and is dated on the period's first day.
    """
    join_keys = ["customer_code"]
    all_routes = build_document_routes(books)
    affected_customers = (
        all_routes.join(changed_accounts.distinct(), "account_id")
        .select(*join_keys)
        .distinct()
    )
    routes = skew_join(all_routes, affected_customers, join_keys, "left_semi")
    debits = debit_balances(balances, "account_id")
    routes = materialize(skew_join(routes, debits, ["account_id"], "left"))

    routes_with_balance = routes.filter(col("total_balance").isNotNull())
    candidates = materialize(
        _find_open_candidates(
            books.documents.select(*RUNNING_BALANCE_INPUT_COLUMNS),
            routes_with_balance,
            period_totals,
        )
    )
    current_items = _filter_open_items(candidates, _group_by_customer(candidates))
    stale_items = skew_join(
        previous_items, routes.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    return compute_changes(
        stale_items, current_items.select(*OPEN_ITEMS.columns), ITEM_KEY
    )


def find_open_documents(
    documents: DataFrame, routes: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the ``documents`` that make up the ``total_balance`` of their ``routes``."""
    return apply_per_customer(
        documents, routes, listings, _filter_open_items, skip_closed=True
    )


def apply_per_customer(
    documents: DataFrame,
    routes: DataFrame,
    listings: DataFrame,
    transform: Callable[[DataFrame, SkewAwareGroups], DataFrame],
    *,
    skip_closed: bool = False,
) -> DataFrame:
    """Join ``documents`` to their ``routes`` and apply ``transform``, grouped by customer.

    ``listings`` is a cheap approximation of that join, used to detect oversized customers. These
    are processed separately, and with ``skip_closed`` their fully settled history is pruned before
    sorting. Routes are materialized so that Spark knows their size and, when they are small, can
    join them to the documents without a shuffle.
    """
    join_keys = list(ACCOUNT_KEY)
    routes, groups = run_concurrently(
        documents.sparkSession,
        lambda: routes if fits_one_task(documents) else materialize(routes),
        lambda: _group_by_customer(listings),
    )
    if not groups.oversized:
        return transform(documents.join(routes, join_keys), groups)

    oversized_routes = materialize(routes.filter(groups.is_oversized()))
    if skip_closed:
        oversized_rows = materialize(_find_open_candidates(documents, oversized_routes))
    else:
        oversized_rows = materialize(documents.join(oversized_routes, join_keys))

    other_routes = routes.filter(~groups.is_oversized())
    is_oversized_account = is_customer() & groups.is_oversized("account_id")
    if other_routes.filter(is_oversized_account).isEmpty():
        documents = documents.filter(~is_oversized_account)
    return stack(
        transform(documents.join(other_routes, join_keys), groups.ordinary()),
        transform(oversized_rows, _group_by_customer(oversized_rows)),
    )


def open_part(
    running_column: str = "running_balance", balance_column: str = "total_balance"
) -> Column:
    """Return a document's open amount, or null if other documents already cover the balance."""
    amount = col("current_balance")
    unallocated = col(balance_column) - (col(running_column) - amount)
    return as_total(when(unallocated > 0, least(unallocated, amount)))


def _group_by_customer(routed: DataFrame) -> SkewAwareGroups:
    return SkewAwareGroups.of(routed, ["customer_code"], "transaction_id")


def _with_running_balance(routed: DataFrame, customers: SkewAwareGroups) -> DataFrame:
    accumulated = customers.accumulate(
        routed,
        DOCUMENT_ORDER,
        descending=True,
        running_balance=running_sum("current_balance"),
    )
    return accumulated.withColumn("running_balance", as_total("running_balance"))


def _filter_open_items(routed: DataFrame, customers: SkewAwareGroups) -> DataFrame:
    """Keep open documents. Each is checked, as one older than a credit note can be open again."""
    with_remaining = _with_running_balance(routed, customers).withColumn(
        "remaining_invoice_balance", open_part()
    )
    return with_remaining.filter(col("remaining_invoice_balance").isNotNull())


def _find_open_candidates(
    documents: DataFrame, routes: DataFrame, period_totals: DataFrame | None = None
) -> DataFrame:
    """Return each customer's routed documents back to the earliest day that may have an open item.

    The running total before a document is at least the sum of all newer days plus that day's credit
    notes. If this lower bound covers the balance, the whole day is closed, so daily totals suffice.
    """
    amount = col("current_balance")
    transaction_date = col("transaction_date")
    latest_first = Window.partitionBy("customer_code").orderBy(transaction_date.desc())
    newer_total = or_zero(
        F.sum("net").over(latest_first.rowsBetween(Window.unboundedPreceding, -1))
    )
    horizons = (
        (documents if period_totals is None else period_totals)
        .join(routes, list(ACCOUNT_KEY))
        .groupBy("customer_code", transaction_date)
        .agg(
            F.sum(amount).alias("net"),
            F.sum(least(amount, lit(0))).alias("credited"),
            F.max("total_balance").alias("balance"),
        )
        .withColumn("least_ahead", newer_total + col("credited"))
        .filter(col("least_ahead") < col("balance"))
        .groupBy("customer_code")
        .agg(
            when(every(transaction_date.isNotNull()), F.min(transaction_date)).alias(
                "horizon"
            )
        )
    )
    # Join horizons to the routes first; joining them later would shuffle all documents by customer.
    bounded_routes = materialize(skew_join(routes, horizons, ["customer_code"]))
    horizon = col("horizon")
    routed = documents.filter(since(bounded_routes, "horizon")).join(
        bounded_routes, list(ACCOUNT_KEY)
    )
    return routed.filter(horizon.isNull() | (transaction_date >= horizon)).drop(
        "horizon"
    )
