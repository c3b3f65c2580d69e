"""Diagnostics that find and explain discrepancies between the report and the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, when

from duebook.functions.money import as_total, total
from duebook.operators.balances import customer_balances, debit_balances
from duebook.operators.joins import skew_join, stack
from duebook.operators.open_items import (
    DOCUMENT_ORDER,
    RUNNING_BALANCE_INPUT_COLUMNS,
    find_open_items,
    open_part,
    compute_running_balances,
    apply_per_customer,
)
from duebook.operators.ordered import SkewAwareGroups, running_sum
from duebook.operators.routes import (
    build_document_routes,
    get_routes_with_balance,
    get_candidate_listings,
)
from duebook.session import fits_one_task
from duebook.sources.books import Source, open_books
from duebook.sources.workspace import materialize


def ledger_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each customer's open items with the ledger balance: matched, short or over.

    A credit balance is expected to have no open items, so it is compared as 0.
    """
    books = open_books(spark, source)
    balances = customer_balances(books.ledger, books.relations)
    balances = balances if fits_one_task(balances) else materialize(balances)
    items = find_open_items(books, routes=get_routes_with_balance(books, balances))
    difference = col("open_amount") - greatest("ledger_balance", lit(0))
    status = (
        when(difference < 0, "short").when(difference > 0, "over").otherwise("matched")
    )
    return (
        stack(
            balances.select("customer_code", "total_balance"),
            items.select("customer_code", "remaining_invoice_balance"),
        )
        .filter(col("customer_code").isNotNull())
        .groupBy("customer_code")
        .agg(
            total("total_balance").alias("ledger_balance"),
            count("remaining_invoice_balance").alias("item_count"),
            total("remaining_invoice_balance").alias("open_amount"),
        )
        .withColumns({"difference": as_total(difference), "status": status})
    )


def tied_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize documents that share a customer, date and number, with their open amounts.

    Each one's running balance includes the others, so a tie can reduce or hide open amounts.
    """
    return (
        compute_running_balances(open_books(spark, source))
        .withColumn("open_part", open_part())
        .groupBy("customer_code", *DOCUMENT_ORDER)
        .agg(
            count("*").alias("document_count"),
            total("current_balance").alias("tied_amount"),
            count("open_part").alias("open_count"),
            total("open_part").alias("open_amount"),
        )
        .filter(col("document_count") > 1)
    )


def balance_key_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customers whose open items change if vendor documents use the customer's balance.

    The report and that variant process documents in the same order, so they share one sort.
    """
    books = open_books(spark, source)
    balances = customer_balances(books.ledger, books.relations)
    balance_keys = {"report": "account_id", "variant": "customer_code"}

    routes = build_document_routes(books)
    for scenario, join_key in balance_keys.items():
        routes = skew_join(
            routes,
            debit_balances(balances, join_key, f"{scenario}_total"),
            [join_key],
            "left",
        )
    routes = routes.filter(coalesce("report_total", "variant_total").isNotNull())

    def compute_open_amounts(
        routed_documents: DataFrame, customer_groups: SkewAwareGroups
    ) -> DataFrame:
        amount = col("current_balance")
        sums = {
            scenario: running_sum(when(col(f"{scenario}_total").isNotNull(), amount))
            for scenario in balance_keys
        }
        running_totals = customer_groups.accumulate(
            routed_documents, DOCUMENT_ORDER, descending=True, **sums
        )
        return running_totals.withColumns(
            {
                scenario: open_part(scenario, f"{scenario}_total")
                for scenario in balance_keys
            }
        )

    documents = books.documents.select(*RUNNING_BALANCE_INPUT_COLUMNS)
    open_amounts = apply_per_customer(
        documents, routes, get_candidate_listings(books), compute_open_amounts
    )
    report = col("report")
    variant = col("variant")
    return (
        open_amounts.groupBy("customer_code")
        .agg(
            count_if(report.isNotNull() & variant.isNull()).alias("report_only_count"),
            count_if(report.isNull() & variant.isNotNull()).alias("variant_only_count"),
            count_if(report != variant).alias("changed_count"),
            total(report).alias("report_amount"),
            total(variant).alias("variant_amount"),
        )
        .filter(
            greatest("report_only_count", "variant_only_count", "changed_count") > 0
        )
    )
