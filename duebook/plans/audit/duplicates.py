"""Detection of likely duplicate documents and payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, struct, xxhash64

from duebook.operators.joins import salted_join
from duebook.operators.ordered import SkewAwareGroups, preceding_max
from duebook.sources.books import Source, open_books
from duebook.sources.schemas import ACCOUNT_KEY, DOCUMENTS
from duebook.sources.workspace import materialize


def double_posted_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Return documents that match an earlier one on every column except the transaction ID.

    Candidate duplicates are first identified by a 64-bit hash. Only those candidates are then
    compared column by column, so a hash collision cannot cause a false positive.
    """
    content_cols = [name for name in DOCUMENTS.columns if name != "transaction_id"]
    documents = open_books(spark, source).documents.withColumn(
        "hash", xxhash64(*content_cols)
    )
    duplicate_hashes = materialize(
        documents.groupBy("hash").count().filter(col("count") > 1)
    )
    id_cols = DOCUMENTS.key
    candidates = materialize(
        salted_join(
            documents, duplicate_hashes, ["hash"], "count", id_cols, "left_semi"
        )
    )
    originals = candidates.groupBy(*content_cols).agg(
        F.min("transaction_id").alias("original_id"), count("*").alias("copy_count")
    )
    return (
        salted_join(
            candidates, materialize(originals), content_cols, "copy_count", id_cols
        )
        .filter(col("transaction_id") != col("original_id"))
        .select(
            "transaction_id",
            "original_id",
            "copy_count",
            *ACCOUNT_KEY,
            "reference_number",
            "current_balance",
        )
    )


def suspected_duplicate_payments(
    spark: SparkSession, source: Source, *, within_days: int = 3
) -> DataFrame:
    """Return payments made at most ``within_days`` after one with the same account and amount."""
    payments = (
        open_books(spark, source)
        .payments.filter(col("amount") > 0)
        .dropna(subset=[*ACCOUNT_KEY, "payment_date"])
    )
    order_cols = ["payment_date", "payment_id"]
    return (
        SkewAwareGroups.of(payments, [*ACCOUNT_KEY, "amount"], "payment_id")
        .accumulate(payments, order_cols, previous=preceding_max(struct(*order_cols)))
        .select(
            "payment_id",
            col("previous.payment_id").alias("previous_payment_id"),
            datediff("payment_date", "previous.payment_date").alias("days_apart"),
            *ACCOUNT_KEY,
            "payment_date",
            "amount",
        )
        .filter(col("days_apart") <= within_days)
    )
