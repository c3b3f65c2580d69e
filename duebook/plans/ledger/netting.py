"""The effect of netting related vendors into customer balances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from duebook.functions.money import as_total, clamp, net_debit, or_zero, total
from duebook.operators.balances import vendor_balances, vendor_links
from duebook.operators.joins import skew_join, stack
from duebook.operators.lookups import key_by_customer_code
from duebook.sources.books import Source, open_books


def customer_vendor_netting(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer and vendor balances and their offset for customers with related vendors."""
    books = open_books(spark, source)
    customer_postings = key_by_customer_code(
        books.ledger.withColumn("own_net", net_debit()), "own_net"
    )
    vendors = skew_join(
        vendor_links(books.relations),
        vendor_balances(books.ledger),
        ["vendor_code"],
        "left",
    )
    own_balance = col("own_balance")
    vendor_balance = col("vendor_balance")
    return (
        stack(customer_postings, vendors)
        .groupBy("customer_code")
        .agg(
            total("own_net").alias("own_balance"),
            count("vendor_code").alias("vendor_count"),
            total("total_balance").alias("vendor_balance"),
        )
        .filter(col("vendor_count") > 0)
        .withColumn("total_balance", as_total(own_balance + vendor_balance))
        .withColumn("offset_amount", as_total(clamp(own_balance, -vendor_balance)))
    )


def shared_vendor_overcount(spark: SparkSession, source: Source) -> DataFrame:
    """Return vendors linked to multiple customers, with the balance overcounted as a result."""
    books = open_books(spark, source)
    shared_vendors = (
        vendor_links(books.relations)
        .groupBy("vendor_code")
        .agg(count("*").alias("customer_count"))
        .filter(col("customer_count") > 1)
    )
    balance = as_total(or_zero("total_balance"))
    return shared_vendors.join(
        vendor_balances(books.ledger), "vendor_code", "left"
    ).select(
        "vendor_code",
        "customer_count",
        or_zero("posting_count").alias("posting_count"),
        balance.alias("vendor_balance"),
        as_total(balance * (col("customer_count") - 1)).alias("overcounted_balance"),
    )
