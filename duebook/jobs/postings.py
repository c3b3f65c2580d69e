"""Keep a stored copy of the ledger in sync with the change feed."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, when, xxhash64

from duebook.functions.money import (
    AMOUNT,
    as_total,
    floor_divide,
    net_debit,
    or_zero,
    total,
)
from duebook.jobs.feed import FeedIntake
from duebook.operators.changes import DELETED
from duebook.operators.joins import stack
from duebook.operators.ordered import SkewAwareGroups, running_count
from duebook.session import run_concurrently
from duebook.sources.books import Books, Source, open_books
from duebook.sources.schemas import ACCOUNT_KEY, DOCUMENTS, INSERT, LEDGER
from duebook.sources.stored import StoredTable
from duebook.sources.workspace import materialize, make_unique_path

COPY = "copy"
MAX_POSTING_AMOUNT = Decimal(10**AMOUNT.precision - 1).scaleb(-AMOUNT.scale)


def post_changes_to_ledger(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Post the feed's inserts, updates and deletes to the ledger and return changed balances.

    Each account is posted the net effect of its accepted changes, minus the amount posted by
    previous runs into ``target``. The ledger is append-only, and each posting gets a new ID.
    """
    books = open_books(spark, source)
    target = target or make_unique_path(spark, "ledger")
    ledger = StoredTable(spark, target, LEDGER)
    intake = FeedIntake(spark, target)
    run_concurrently(
        spark, lambda: ledger.replace(books.ledger, COPY), lambda: intake.take(books)
    )
    if intake.progress() not in ledger.tags():
        posted = ledger.written(*set(ledger.tags()) - {COPY})
        net_amounts = _net_amounts_by_account(
            due=_document_movements(books, intake), posted=posted
        )
        last_id = ledger.read().agg(or_zero(F.max("ledger_id"))).first()[0]
        unposted = net_amounts.select(
            *ACCOUNT_KEY, (col("due") - col("posted")).alias("net")
        )
        ledger.append(_build_postings(unposted, last_id), intake.progress())

    balance_delta = as_total(col("new_balance") - col("old_balance"))
    return (
        _net_amounts_by_account(
            old_balance=ledger.written(COPY), new_balance=ledger.read()
        )
        .filter(balance_delta != 0)
        .select(
            *ACCOUNT_KEY,
            "old_balance",
            balance_delta.alias("posted_amount"),
            "new_balance"
        )
    )


def _document_movements(books: Books, intake: FeedIntake) -> DataFrame:
    """Return inserted and updated documents, plus reversals of replaced or deleted originals."""
    corrections = materialize(intake.corrections())
    replaced = books.documents.join(corrections, list(DOCUMENTS.key), "left_semi")
    reversal = {
        "amount_debit": col("amount_credit"),
        "amount_credit": col("amount_debit"),
    }
    return stack(
        intake.accepted.read().filter(col("change_type") == INSERT),
        corrections.filter(~col(DELETED)),
        replaced.withColumns(reversal),
    )


def _net_amounts_by_account(**tables: DataFrame) -> DataFrame:
    """Sum debits minus credits per account, with one output column for each of ``tables``."""
    rows = stack(
        *(
            df.select(*ACCOUNT_KEY, net_debit().alias(name))
            for name, df in tables.items()
        )
    )
    return rows.groupBy(*ACCOUNT_KEY).agg(*(total(name).alias(name) for name in tables))


def _build_postings(unposted: DataFrame, last_id: int) -> DataFrame:
    """Build ledger rows for each account's ``net``, splitting at ``MAX_POSTING_AMOUNT``."""
    abs_net = F.abs("net")
    chunk_index = col("piece")
    chunk_indices = sequence(lit(0), floor_divide(abs_net, lit(MAX_POSTING_AMOUNT)))
    amount = least(abs_net - chunk_index * MAX_POSTING_AMOUNT, lit(MAX_POSTING_AMOUNT))
    postings = materialize(
        unposted.withColumn("piece", explode(chunk_indices))
        .filter(amount > 0)
        .withColumn("amount_debit", when(col("net") > 0, amount))
        .withColumn("amount_credit", when(col("net") < 0, amount))
        .withColumn("row_id", xxhash64(*ACCOUNT_KEY, chunk_index))
    )
    numbered = SkewAwareGroups.single(postings, "row_id").accumulate(
        postings, [*ACCOUNT_KEY, "piece"], place=running_count()
    )
    return numbered.withColumn("ledger_id", col("place") + last_id)
