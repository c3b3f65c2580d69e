"""Ledger balances of accounts, and of customers together with their related vendors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from duebook.functions.accounts import is_customer, is_vendor
from duebook.functions.money import as_total, net_debit
from duebook.operators.joins import skew_join, stack
from duebook.sources.schemas import VENDOR_TYPE_CODE

LEDGER_SUMS = ("posting_count", "amount_debit", "amount_credit")


def vendor_links(relations: DataFrame) -> DataFrame:
    """Return the distinct (``vendor_code``, ``customer_code``) pairs whose ledgers are netted."""
    return (
        relations.filter(col("vendor_type_code") == VENDOR_TYPE_CODE)
        .select("vendor_code", col("account_id").alias("customer_code"))
        .distinct()
    )


def add_up(df: DataFrame, *keys: str) -> DataFrame:
    """Sum the ``LEDGER_SUMS`` columns by ``keys`` and add the net ``total_balance``.

    A debit or credit total with no amounts stays null, to distinguish it from one that sums to 0.
    """
    return (
        df.groupBy(*keys)
        .agg(
            F.sum("posting_count").alias("posting_count"),
            as_total(F.sum("amount_debit")).alias("amount_debit"),
            as_total(F.sum("amount_credit")).alias("amount_credit"),
        )
        .withColumn("total_balance", as_total(net_debit()))
    )


def _as_sums(postings: DataFrame, key_col: str) -> DataFrame:
    return postings.withColumn("posting_count", lit(1)).select(
        col("account_id").alias(key_col), *LEDGER_SUMS
    )


def vendor_balances(postings: DataFrame) -> DataFrame:
    """Return the posting totals and balance for each ``vendor_code``."""
    return add_up(_as_sums(postings.filter(is_vendor()), "vendor_code"), "vendor_code")


def customer_balances(postings: DataFrame, relations: DataFrame) -> DataFrame:
    """Return the posting totals and balance for each ``customer_code``, including its vendors.

    Vendor postings are aggregated before the join, so a high-volume vendor with many customers
    produces one row per relation instead of one per relation and posting.
    """
    customer_postings = _as_sums(postings.filter(is_customer()), "customer_code")
    vendor_totals = skew_join(
        vendor_links(relations), vendor_balances(postings), ["vendor_code"]
    )
    return add_up(
        stack(customer_postings, vendor_totals.select(*customer_postings.columns)),
        "customer_code",
    )


def debit_balances(
    balances: DataFrame, key_col: str, balance_col: str = "total_balance"
) -> DataFrame:
    """Return the positive customer balances as the columns ``key_col`` and ``balance_col``."""
    return balances.filter(col("total_balance") > 0).select(
        col("customer_code").alias(key_col), col("total_balance").alias(balance_col)
    )
