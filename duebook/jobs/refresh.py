"""Jobs that refresh stored open items and account profiles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    greatest,
    lit,
    unix_date,
    when,
)

from duebook.functions.accounts import is_customer
from duebook.functions.money import TOTAL, floor_divide
from duebook.jobs.feed import FeedIntake
from duebook.operators.balances import customer_balances
from duebook.operators.changes import DELETED, apply_changes
from duebook.operators.joins import stack
from duebook.operators.open_items import (
    ITEM_KEY,
    OPEN_ITEMS,
    find_open_items,
    compute_open_item_changes,
)
from duebook.operators.settlement import Settlement
from duebook.session import run_concurrently
from duebook.sources.books import Books, Source, open_books
from duebook.sources.schemas import (
    ACCOUNT_KEY,
    DOCUMENTS,
    PAYMENT_METRICS,
    PROFILES,
    TEXT,
    Table,
)
from duebook.sources.stored import StoredTable
from duebook.sources.workspace import materialize, make_unique_path

ITEM_MOVEMENTS = Table(
    "open_item_movements",
    {
        **OPEN_ITEMS.types_of(*ITEM_KEY),
        "movement": TEXT,
        "old_amount": TOTAL,
        "new_amount": TOTAL,
    },
    ITEM_KEY,
)


def refresh_open_items(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Apply feed corrections to stored open items and return those opened, closed or changed.

    Only customers affected by a new correction are recomputed. Movements are written before the
    items so that they are not lost if the job fails between the two writes.
    """
    books = open_books(spark, source)
    target = target or make_unique_path(spark, "open-items")
    items = StoredTable(spark, target, OPEN_ITEMS)
    intake = FeedIntake(spark, target)
    movements = StoredTable(spark, target, ITEM_MOVEMENTS)

    def initialize_items() -> None:
        if not items.exists():
            items.replace(find_open_items(books))

    run_concurrently(spark, initialize_items, lambda: intake.take(books))
    tag = intake.progress()
    if tag not in items.tags():
        changes = materialize(_changes_after(intake, books, items))
        movements.replace(_classify_movements(changes), tag)
        items.merge(changes, tag)
    return movements.read()


def _changes_after(intake: FeedIntake, books: Books, items: StoredTable) -> DataFrame:
    """Compute open item changes for all past and current accounts of newly corrected documents."""
    history = intake.history(intake.news_for(items))
    history = materialize(history.select("transaction_id", "account_id"))
    original_docs = books.documents.join(history, "transaction_id", "left_semi")
    affected_accounts = stack(
        original_docs.select("account_id"), history.select("account_id")
    )
    corrected_docs = apply_changes(books.documents, intake.corrections(), DOCUMENTS.key)
    balances = customer_balances(books.ledger, books.relations)
    books = books.replacing({DOCUMENTS.name: corrected_docs})
    return compute_open_item_changes(books, balances, items.read(), affected_accounts)


def _classify_movements(changes: DataFrame) -> DataFrame:
    old = col("before.remaining_invoice_balance")
    new = col("remaining_invoice_balance")
    movement = (
        when(old.isNull(), "opened").when(col(DELETED), "closed").otherwise("changed")
    )
    return changes.filter(~old.eqNullSafe(new)).select(
        *ITEM_KEY,
        movement.alias("movement"),
        old.alias("old_amount"),
        new.alias("new_amount")
    )


def refresh_average_payment_days(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Recompute each customer's mean days to pay and mean due date, and upsert account profiles.

    Both means are weighted by allocated credit amount. Returns the metrics of all stored profiles,
    and whether each profile was updated, inserted or kept relative to the source.
    """
    books = open_books(spark, source)
    profiles = StoredTable(
        spark, target or make_unique_path(spark, "profiles"), PROFILES
    )
    metrics, _ = run_concurrently(
        spark,
        lambda: materialize(_payment_metrics(books)),
        lambda: profiles.replace(books.profiles, "copy"),
    )
    profiles.upsert(
        metrics.join(profiles.read().drop(*PAYMENT_METRICS), list(ACCOUNT_KEY), "left")
    )

    existing_profiles = books.profiles.select(
        *ACCOUNT_KEY, lit("updated").alias("outcome")
    )
    outcomes = (
        metrics.select(*ACCOUNT_KEY)
        .join(existing_profiles, list(ACCOUNT_KEY), "left")
        .fillna("inserted", "outcome")
    )
    return (
        profiles.read()
        .select(*ACCOUNT_KEY, *PAYMENT_METRICS)
        .join(outcomes, list(ACCOUNT_KEY), "left")
        .fillna("kept", "outcome")
    )


def _payment_metrics(books: Books) -> DataFrame:
    def weighted_mean(days: Column) -> Column:
        weight = when(days.isNotNull(), col("allocated_amount"))
        return floor_divide(F.sum(weight * days), F.sum(weight)).cast("int")

    mean_due_day = weighted_mean(unix_date("payment_due_date"))
    return (
        Settlement.of(books)
        .allocations()
        .groupBy("account_id")
        .agg(
            weighted_mean(greatest("days_to_credit", lit(0))).alias(
                "average_day_debit"
            ),
            date_from_unix_date(mean_due_day).alias("average_due_date_debit"),
        )
        .join(books.master.filter(is_customer()).select(*ACCOUNT_KEY), "account_id")
    )
