"""Customer ledger balances and postings, receivables concentration and subledger reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.functions.accounts import is_customer, is_vendor
from duebook.functions.money import as_total, net_debit, ratio, total
from duebook.operators.balances import customer_balances, debit_balances, vendor_links
from duebook.operators.joins import stack
from duebook.operators.ordered import (
    SkewAwareGroups,
    group_sum,
    running_count,
    running_sum,
)
from duebook.sources.books import Source, open_books
from duebook.sources.schemas import ACCOUNT_KEY, LEDGER
from duebook.sources.workspace import materialize


def balance_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's debits, credits and net balance, including related vendors."""
    books = open_books(spark, source)
    return customer_balances(books.ledger, books.relations).drop("posting_count")


def ledger_books(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ledger postings that make up each customer's balance.

    A shared vendor's postings are repeated for each related customer.
    """
    books = open_books(spark, source)
    customer_postings = books.ledger.filter(is_customer()).withColumn(
        "customer_code", col("account_id")
    )
    links = vendor_links(books.relations).withColumnRenamed("vendor_code", "account_id")
    vendor_postings = books.ledger.filter(is_vendor()).join(links, "account_id")
    return stack(customer_postings, vendor_postings).select(
        "customer_code", *LEDGER.columns
    )


def receivables_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank debtors by descending balance, with the cumulative share of total receivables."""
    books = open_books(spark, source)
    balances = debit_balances(
        customer_balances(books.ledger, books.relations), "customer_code"
    )
    debtors = materialize(balances.filter(col("customer_code").isNotNull()))
    ranked = SkewAwareGroups.single(debtors, "customer_code").accumulate(
        debtors.withColumn("largest_first", -col("total_balance")),
        ["largest_first", "customer_code"],
        rank_no=running_count(),
        cumulative_balance=running_sum("total_balance"),
        all_receivables=group_sum("total_balance"),
    )
    return ranked.select(
        "customer_code",
        "total_balance",
        "rank_no",
        as_total("cumulative_balance").alias("cumulative_balance"),
        ratio("cumulative_balance", "all_receivables").alias("cumulative_share"),
    )


def subledger_differences(spark: SparkSession, source: Source) -> DataFrame:
    """Return accounts whose ledger balance does not reconcile to documents minus payments."""
    books = open_books(spark, source)
    amounts = stack(
        books.ledger.select(*ACCOUNT_KEY, net_debit().alias("ledger_net")),
        books.documents.select(*ACCOUNT_KEY, net_debit().alias("document_net")),
        books.payments.select(*ACCOUNT_KEY, col("amount").alias("paid_amount")),
    )
    difference = col("ledger_net") + col("paid_amount") - col("document_net")
    return (
        amounts.groupBy(*ACCOUNT_KEY)
        .agg(
            *(
                total(name).alias(name)
                for name in ("ledger_net", "document_net", "paid_amount")
            )
        )
        .withColumn("difference", as_total(difference))
        .filter(col("difference") != 0)
    )
