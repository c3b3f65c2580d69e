"""Document and customer volumes by salesperson, office and account."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    last,
    lit,
    sequence,
    trunc,
    when,
)

from duebook.functions.accounts import (
    account_label,
    is_customer,
    is_identified_customer,
    is_invoice,
    parse_account_label,
)
from duebook.functions.money import total
from duebook.functions.sketches import distinct_sketch, merge_group
from duebook.functions.text import or_empty
from duebook.operators.joins import stack
from duebook.operators.lookups import get_valid_assignments
from duebook.sources.books import Source, open_books
from duebook.sources.schemas import ACCOUNT_KEY
from duebook.sources.workspace import materialize

# A heavy hitter's count error is at most roughly the threshold count divided by this factor.
HEAVY_HITTER_ACCURACY = 8


def invoiced_by_salesperson_at_date(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate invoices by month and by the salesperson assigned as of the invoice date.

    Invoices and assignments are each aggregated to one row per account and day, then unioned, and
    the salesperson is forward-filled. The number of days bounds the size of each window partition.
    """
    books = open_books(spark, source)
    assignments = (
        get_valid_assignments(books)
        .filter(is_customer())
        .groupBy("account_id", col("start_date").alias("on"))
        .agg(F.min("salesperson_code").alias("taken_over_by"))
    )
    daily_invoices = (
        books.documents.filter(
            is_customer() & is_invoice() & col("transaction_date").isNotNull()
        )
        .groupBy("account_id", col("transaction_date").alias("on"))
        .agg(count("*").alias("invoices"), F.sum("current_balance").alias("amount"))
    )
    # Nulls sort first: undated assignments before all dates, assignments before same-day invoices.
    date_window = Window.partitionBy("account_id").orderBy("on", "invoices")
    assigned_salesperson = last("taken_over_by", ignorenulls=True).over(date_window)
    return (
        stack(assignments, daily_invoices)
        .withColumn("salesperson_code", or_empty(assigned_salesperson))
        .filter(col("invoices").isNotNull())
        .groupBy("salesperson_code", trunc("on", "month").alias("month_start"))
        .agg(
            F.sum("invoices").alias("invoice_count"),
            count_distinct("account_id").alias("customer_count"),
            total("amount").alias("invoiced_amount"),
        )
    )


def approx_active_customers(
    spark: SparkSession, source: Source, *, trailing_months: int = 12
) -> DataFrame:
    """Estimate each office's distinct customers per month and over the trailing months.

    Each month's HLL sketch is built once; trailing counts merge sketches to avoid a rescan.
    """
    monthly_sketches = (
        open_books(spark, source)
        .documents.filter(
            is_identified_customer() & col("transaction_date").isNotNull()
        )
        .groupBy("office_code", trunc("transaction_date", "month").alias("served_in"))
        .agg(
            count("*").alias("documents"),
            distinct_sketch("account_id").alias("customers"),
        )
    )
    is_report_month = col("age") == 0
    month_customers = when(is_report_month, hll_sketch_estimate("customers"))
    return (
        monthly_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(trailing_months - 1)))
        )
        .groupBy("office_code", add_months("served_in", "age").alias("month_start"))
        .agg(
            F.max(when(is_report_month, col("documents"))).alias("document_count"),
            F.max(month_customers).alias("month_customers"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("trailing_customers"),
        )
        .filter(col("document_count").isNotNull())
    )


def approx_heavy_accounts(
    spark: SparkSession, source: Source, *, min_share: float = 0.0015
) -> DataFrame:
    """Return the accounts whose estimated share of all documents is at least ``min_share``.

    A single scan builds fixed-size frequent-item sketches, so other accounts are never shuffled.
    """
    k = math.ceil(HEAVY_HITTER_ACCURACY / min_share)
    top_k = call_function("approx_top_k", account_label(), lit(k), lit(3 * k))
    partial_counts = materialize(
        open_books(spark, source)
        .documents.dropna(subset=ACCOUNT_KEY)
        .groupBy(merge_group())
        .agg(top_k.alias("heaviest"), count("*").alias("documents"))
    )
    return (
        partial_counts.select(inline("heaviest"))
        .groupBy("item")
        .agg(F.sum("count").alias("estimated_documents"))
        .withColumn("total_documents", partial_counts.agg(F.sum("documents")).scalar())
        .filter(col("estimated_documents") >= min_share * col("total_documents"))
        .withColumns(parse_account_label("item"))
        .select(*ACCOUNT_KEY, "estimated_documents", "total_documents")
    )
