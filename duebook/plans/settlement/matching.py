"""Cash application for customers who do not pay their oldest invoice first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from duebook.operators.clearing import DEFAULT_PAGE_SIZE, clear_by_amount
from duebook.operators.joins import stack
from duebook.operators.settlement import PAYMENT, build_settlement_entries
from duebook.sources.books import Source, open_books


def match_payments_by_amount(
    spark: SparkSession, source: Source, *, page_entries: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Match each customer payment to its most likely invoices and report the ``rule`` used.

    ``same_amount``, ``same_total`` and the lower-confidence ``chosen_total`` require amounts to
    match to the cent; ``earliest_due`` is a heuristic. Any remainder with no invoice left to pay is
    listed as ``unapplied``, so each payment's rows sum to its amount and no invoice is overpaid.

    A payment is compared with every run of consecutive open documents on its account. Split
    payments and non-consecutive subsets are searched in pages of ``page_entries`` open entries; a
    typical account fits in one page. A match that may be coincidental is a ``possible_total``.
    """
    books = open_books(spark, source)
    settlement = clear_by_amount(
        build_settlement_entries(books.documents, books.payments), page_entries
    )
    unapplied = settlement.unused_credits().withColumn("rule", lit("unapplied"))
    return (
        stack(settlement.allocations(), unapplied)
        .filter(col("credit_kind") == PAYMENT)
        .select(
            col("credit_id").alias("payment_id"),
            "account_id",
            col("credit_date").alias("payment_date"),
            "transaction_id",
            "payment_due_date",
            coalesce("allocated_amount", "unapplied_amount").alias("matched_amount"),
            "rule",
        )
    )
