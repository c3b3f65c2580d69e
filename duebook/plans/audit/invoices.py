"""Invoice checks for header mismatches, payment term deviations and amount outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, when

from duebook.functions.accounts import is_customer, is_identified_customer, is_invoice
from duebook.functions.money import AMOUNT, total
from duebook.operators.joins import skew_join, stack
from duebook.operators.ordered import SkewAwareGroups, group_sum, running_count
from duebook.sources.books import Books, Source, open_books
from duebook.sources.workspace import materialize


def invoice_header_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoices with a missing header or a mismatched header date, and orphaned headers.

    Each direction is a separate join, because Spark cannot split a skewed key in a full outer join.
    """
    books = open_books(spark, source)
    headers = books.headers.select("invoice_header_id", "invoice_date")
    invoices = books.documents.filter(is_invoice()).select(
        "transaction_id",
        col("application_id").alias("invoice_header_id"),
        "transaction_date",
    )
    is_linked = col("invoice_header_id").isNotNull()
    issue = when(col("has_header").isNull(), "no_header").when(
        ~col("transaction_date").eqNullSafe(col("invoice_date")), "date_differs"
    )
    mismatched_invoices = (
        invoices.filter(is_linked)
        .join(headers.withColumn("has_header", lit(True)), "invoice_header_id", "left")
        .withColumn("issue", issue)
        .filter(col("issue").isNotNull())
    )
    referenced_header_ids = (
        invoices.filter(is_linked).select("invoice_header_id").distinct()
    )
    orphaned_headers = headers.join(
        referenced_header_ids, "invoice_header_id", "left_anti"
    )
    return stack(
        invoices.filter(~is_linked).withColumn("issue", lit("no_link")),
        mismatched_invoices,
        orphaned_headers.withColumn("issue", lit("no_document")),
    ).select(
        "transaction_id",
        "invoice_header_id",
        "issue",
        "transaction_date",
        "invoice_date",
    )


def payment_term_deviations(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers with invoice due dates that deviate from their agreed payment term."""
    books = open_books(spark, source)
    terms = books.master.filter(is_customer()).select("account_id", "payment_term")
    extra_days = datediff("payment_due_date", "transaction_date") - col("payment_term")
    return (
        _get_customer_invoices(books)
        .transform(skew_join, terms, ["account_id"])
        .filter(extra_days.isNotNull())
        .groupBy("account_id", "payment_term")
        .agg(
            count("*").alias("invoice_count"),
            count_if(extra_days > 0).alias("longer_count"),
            count_if(extra_days < 0).alias("shorter_count"),
            F.max(extra_days).alias("max_extra_days"),
            total("current_balance", extra_days > 0).alias("extended_amount"),
        )
        .filter(col("longer_count") + col("shorter_count") > 0)
    )


def invoice_amount_outliers(
    spark: SparkSession, source: Source, *, min_invoices: int = 8, deviations: int = 10
) -> DataFrame:
    """Return invoices more than ``deviations`` MADs above their customer's median amount.

    Unlike the mean and standard deviation, the median and the median absolute deviation (MAD) are
    robust to outliers.
    """
    invoices = _get_customer_invoices(open_books(spark, source)).select(
        "transaction_id", "account_id", "current_balance"
    )
    groups = SkewAwareGroups.of(invoices, ["account_id"], "transaction_id")

    def compute_medians(
        df: DataFrame, value_col: str, alias: str, *extra_cols: str
    ) -> DataFrame:
        """Compute exact lower medians by rank; Spark's median buffers a whole group in one task."""
        ranked = groups.accumulate(
            df, [value_col], rank=running_count(), size=group_sum(lit(1))
        )
        return materialize(
            ranked.filter(
                (col("size") >= min_invoices) & (col("rank") * 2 >= col("size"))
            )
            .groupBy("account_id", *extra_cols)
            .agg(F.min(value_col).cast(AMOUNT).alias(alias))
        )

    deviation = col("current_balance") - col("median_amount")
    medians = compute_medians(invoices, "current_balance", "median_amount")
    abs_deviations = skew_join(invoices, medians, ["account_id"]).withColumn(
        "distance", F.abs(deviation)
    )
    mad_stats = compute_medians(
        groups.staged(abs_deviations), "distance", "median_deviation", "median_amount"
    )
    return skew_join(invoices, mad_stats, ["account_id"]).filter(
        deviation > deviations * col("median_deviation")
    )


def _get_customer_invoices(books: Books) -> DataFrame:
    return books.documents.filter(
        is_identified_customer() & is_invoice() & (col("current_balance") > 0)
    )
