"""Streaming FIFO settlement of debts against incoming credits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from duebook.functions.money import AMOUNT, TOTAL, clamp, total
from duebook.operators.changes import compute_changes
from duebook.operators.joins import stack
from duebook.operators.ordered import SkewAwareGroups, running_sum
from duebook.operators.settlement import build_settlement_entries
from duebook.operators.skipping import SKIPPING_ORDER, since
from duebook.session import run_concurrently
from duebook.sources.schemas import DATE, DOCUMENTS, PAYMENTS, TEXT, Table
from duebook.sources.workspace import materialize
from duebook.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

# Maps a debt's settlement entry columns to the corresponding document columns.
DEBT_COLUMNS = {
    "entry_id": "transaction_id",
    "account_id": "account_id",
    "entry_date": "transaction_date",
    "same_day_order": "reference_number",
    "amount": "current_balance",
}
DEBTS = Table(
    "received_debts", DOCUMENTS.types_of(*DEBT_COLUMNS.values()), DOCUMENTS.key
)
UNSETTLED = Table(
    "unsettled_invoices", {**DEBTS.columns, "open_amount": AMOUNT}, DOCUMENTS.key
)

# Per account: total debts minus total credits, and the earliest debt date in its latest batch.
ACCOUNT_TOTALS = Table(
    "account_totals",
    {"account_id": TEXT, "outstanding": TOTAL, "new_since": DATE},
    ("account_id",),
)


def stream_unsettled_invoices(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain the debts that remain open after applying all received credits in FIFO order.

    The open debts are the most recent ones that add up to the account's outstanding balance, so
    credits are stored only as a total. All debts are retained, because a late-arriving older debt
    reallocates credits and can reopen settled debts.
    """
    job = StreamJob(spark, source, target, pace)
    debts, totals, unsettled = map(job.stored, (DEBTS, ACCOUNT_TOTALS, UNSETTLED))

    def process_batch(entries: DataFrame, tag: str) -> None:
        new_debts_df = entries.filter("is_debt").withColumnsRenamed(DEBT_COLUMNS)
        run_concurrently(
            spark,
            lambda: debts.append_and_fold(new_debts_df, tag, SKIPPING_ORDER),
            lambda: totals.upsert(_compute_updated_totals(entries, totals.read()), tag),
        )
        unsettled.merge(
            _compute_unsettled_changes(
                unsettled.read(), debts.read(), totals.written(tag)
            ),
            tag,
        )

    job.run(
        build_settlement_entries(job.read(DOCUMENTS), job.read(PAYMENTS)), process_batch
    )
    return unsettled.read().drop("reference_number")


def _compute_updated_totals(entries: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Return updated totals for the accounts in ``entries``."""
    is_debt = col("is_debt")
    amount = col("amount")
    delta_df = entries.groupBy("account_id").agg(
        total(when(is_debt, amount).otherwise(-amount)).alias("added"),
        F.min(when(is_debt, col("entry_date"))).alias("new_since"),
    )
    outstanding = coalesce(col("outstanding") + col("added"), "added")
    existing_df = totals_df.drop("new_since")
    return delta_df.join(existing_df, "account_id", "left").withColumn(
        "outstanding", outstanding
    )


def _compute_unsettled_changes(
    unsettled_df: DataFrame, debts_df: DataFrame, affected_df: DataFrame
) -> DataFrame:
    """Return the change set for the unsettled debts of the accounts in ``affected_df``.

    Settled debts that predate all new debts cannot reopen, so that part of the history is skipped.
    """
    transaction_date = col("transaction_date")
    amount = col("current_balance")
    is_recent = coalesce(transaction_date >= col("new_since"), lit(False))
    existing_df = unsettled_df.join(affected_df, "account_id")
    horizon_filter = since(affected_df.dropna(subset="new_since"), "new_since")
    recent_df = debts_df.filter(horizon_filter).join(affected_df, "account_id")
    candidates_df = materialize(
        stack(recent_df.filter(is_recent), existing_df.filter(~is_recent))
    )
    cumulative_df = SkewAwareGroups.of(
        candidates_df, ["account_id"], "transaction_id"
    ).accumulate(
        candidates_df,
        ["transaction_date", "reference_number", "transaction_id"],
        descending=True,
        with_newer=running_sum(amount),
    )
    remaining = col("outstanding") - col("with_newer") + amount
    updated_df = cumulative_df.filter(remaining > 0).withColumn(
        "open_amount", clamp(remaining, amount).cast(AMOUNT)
    )
    return compute_changes(
        existing_df, updated_df.select(*UNSETTLED.columns), UNSETTLED.key
    )
