"""Incremental updates of customer balances and open items from ledger and document streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, signum, trunc

from duebook.functions.money import TOTAL, total
from duebook.operators.balances import add_up, customer_balances
from duebook.operators.joins import skew_join, stack
from duebook.operators.open_items import (
    OPEN_ITEMS,
    RUNNING_BALANCE_INPUT_COLUMNS,
    compute_open_item_changes,
)
from duebook.operators.skipping import SKIPPING_ORDER
from duebook.session import run_concurrently
from duebook.sources.books import Books
from duebook.sources.schemas import ACCOUNT_KEY, DOCUMENTS, ID, INT, LEDGER, TEXT, Table
from duebook.sources.stored import StoredTable
from duebook.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

BALANCES = Table(
    "customer_balances",
    {
        "customer_code": TEXT,
        "posting_count": ID,
        "amount_debit": TOTAL,
        "amount_credit": TOTAL,
        "total_balance": TOTAL,
    },
    key=("customer_code",),
)
RECEIVED_DOCUMENTS = Table(
    "received_documents",
    DOCUMENTS.types_of(*RUNNING_BALANCE_INPUT_COLUMNS),
    DOCUMENTS.key,
)

# Document balances aggregated by account, month and sign, dated the first of the month.
MONTHLY_SUMS = Table(
    "monthly_sums",
    {
        **DOCUMENTS.types_of(*ACCOUNT_KEY, "transaction_date"),
        "sign": INT,
        "current_balance": TOTAL,
    },
    key=(*ACCOUNT_KEY, "transaction_date", "sign"),
)


def stream_ledger_balances(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Incrementally update each customer's ledger balance, including related vendors."""
    job = StreamJob(spark, source, target, pace)
    books = Books.from_folder(spark, source)
    balances = job.stored(BALANCES)
    job.run(
        job.read(LEDGER),
        lambda postings_df, tag: _update_balances(balances, postings_df, books, tag),
    )
    return balances.read()


def stream_open_items(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Incrementally update open items as documents and ledger postings arrive.

    A posting can reopen a document of any age, so documents are stored in a table rather than in
    streaming state. Each micro-batch recomputes only customers whose documents or balances it
    affected. Monthly sums bound how old their open items can be, so older documents are skipped.
    """
    job = StreamJob(spark, source, target, pace)
    books = Books.from_folder(spark, source)
    documents, monthly_sums, balances, open_items = map(
        job.stored, (RECEIVED_DOCUMENTS, MONTHLY_SUMS, BALANCES, OPEN_ITEMS)
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        is_document = col("transaction_id").isNotNull()
        run_concurrently(
            spark,
            lambda: documents.append_and_fold(
                batch_df.filter(is_document), tag, SKIPPING_ORDER
            ),
            lambda: _update_monthly_sums(
                monthly_sums, batch_df.filter(is_document), tag
            ),
            lambda: _update_balances(
                balances, batch_df.filter(~is_document), books, tag
            ),
        )
        affected_df = stack(
            documents.written(tag).select("account_id"),
            balances.written(tag).select(col("customer_code").alias("account_id")),
        )
        snapshot = books.replacing({DOCUMENTS.name: documents.read()})
        changes_df = compute_open_item_changes(
            snapshot,
            balances.read(),
            open_items.read(),
            affected_df,
            monthly_sums.read(),
        )
        open_items.merge(changes_df, tag)

    job.run(
        stack(
            job.read(DOCUMENTS).select(*RUNNING_BALANCE_INPUT_COLUMNS), job.read(LEDGER)
        ),
        process_batch,
    )
    return open_items.read()


def _update_balances(
    balances: StoredTable, postings_df: DataFrame, books: Books, tag: str
) -> None:
    """Add a batch of postings to the stored balances of the affected customers."""
    delta_df = customer_balances(postings_df, books.relations)
    existing_df = skew_join(
        balances.read(), delta_df.select("customer_code"), BALANCES.key, "left_semi"
    )
    balances.upsert(add_up(stack(existing_df, delta_df), "customer_code"), tag)


def _update_monthly_sums(
    monthly_sums: StoredTable, documents_df: DataFrame, tag: str
) -> None:
    """Add a batch of documents to the stored sums by account, month and sign."""
    key_cols = MONTHLY_SUMS.key
    balance_sum = total("current_balance").alias("current_balance")
    month = trunc("transaction_date", "month")
    sign = signum("current_balance").cast(INT)
    delta_df = documents_df.withColumns({"transaction_date": month, "sign": sign})
    delta_df = delta_df.groupBy(*key_cols).agg(balance_sum)
    existing_df = skew_join(
        monthly_sums.read(), delta_df.select(*key_cols), key_cols, "left_semi"
    )
    monthly_sums.upsert(
        stack(existing_df, delta_df).groupBy(*key_cols).agg(balance_sum), tag
    )
