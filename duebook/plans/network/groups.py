"""Credit risk across the graph of related accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from duebook.functions.accounts import account_label, is_customer, parse_account_label
from duebook.functions.aging import DELINQUENT_DAYS
from duebook.functions.dates import DEFAULT_BALANCE_DATE, DateLike
from duebook.functions.money import net_debit, total
from duebook.operators.graphs import connected_components, find_nearest_sources
from duebook.operators.joins import skew_join, stack
from duebook.operators.lookups import get_profiles_with_address
from duebook.operators.open_items import age_open_items
from duebook.sources.books import Books, Source, open_books
from duebook.sources.schemas import ACCOUNT_KEY, CUSTOMER_TYPE_CODE
from duebook.sources.workspace import materialize


def build_relation_edges(books: Books) -> DataFrame:
    """Return relations as edges between account labels, from vendor ``a`` to customer ``b``."""
    return books.relations.select(
        account_label("vendor_type_code", "vendor_code").alias("a"),
        account_label(lit(CUSTOMER_TYPE_CODE)).alias("b"),
    )


def related_account_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each related account to a group: its connected component in the relation graph.

    A group is identified by its lowest customer id.
    """
    components = connected_components(build_relation_edges(open_books(spark, source)))
    accounts = components.withColumns(parse_account_label("node"))
    groups = accounts.groupBy("component").agg(
        F.min(when(is_customer(), col("account_id"))).alias("group_code"),
        count("*").alias("group_size"),
        count_if(is_customer()).alias("customer_count"),
    )
    return skew_join(accounts, groups, ["component"]).select(
        *ACCOUNT_KEY, "group_code", "group_size", "customer_count"
    )


def group_credit_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Return the net ledger balance per group of known accounts linked by relation or tax number.

    Unlike customer balances, these count a shared vendor once. A group is identified by its lowest
    account. Accounts that share a tax number are linked to the lowest of them rather than pairwise.
    """
    books = open_books(spark, source)
    accounts = books.master.select(*ACCOUNT_KEY, account_label().alias("node"))

    def filter_known_accounts(edges: DataFrame, node_col: str) -> DataFrame:
        return edges.join(
            accounts.select(col("node").alias(node_col)), node_col, "left_semi"
        )

    tax_numbers = materialize(
        get_profiles_with_address(books, ["tax_number"])
        .filter(col("tax_number") != "")
        .select(account_label().alias("a"), "tax_number")
        .transform(filter_known_accounts, "a")
    )
    hub_accounts = tax_numbers.groupBy("tax_number").agg(F.min("a").alias("b"))
    tax_edges = skew_join(tax_numbers, hub_accounts, ["tax_number"]).filter(
        col("a") != col("b")
    )
    relation_edges = (
        build_relation_edges(books)
        .transform(filter_known_accounts, "a")
        .transform(filter_known_accounts, "b")
    )
    components = connected_components(
        stack(relation_edges, tax_edges.drop("tax_number"))
    )
    net_balances = books.ledger.groupBy(*ACCOUNT_KEY).agg(
        F.sum(net_debit()).alias("net")
    )
    group_key = struct(
        col("account_id").alias("group_account_id"),
        col("account_type_code").alias("group_type_code"),
    )
    return (
        accounts.join(net_balances, list(ACCOUNT_KEY), "left")
        .join(components, "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(
            F.min(group_key).alias("least"),
            count("*").alias("account_count"),
            total("net").alias("net_balance"),
        )
        .select("least.*", "account_count", "net_balance")
    )


def distance_to_delinquent_customer(
    spark: SparkSession,
    source: Source,
    *,
    balance_date: DateLike = DEFAULT_BALANCE_DATE
) -> DataFrame:
    """Return the number of relation hops from each account to the nearest delinquent customer."""
    books = open_books(spark, source)
    delinquent_customers = (
        age_open_items(books, balance_date)
        .filter((col("open_amount") > 0) & (col("days_late") > DELINQUENT_DAYS))
        .select(col("customer_code").alias("origin"))
        .distinct()
        .withColumn("node", account_label(lit(CUSTOMER_TYPE_CODE), "origin"))
    )
    return (
        find_nearest_sources(build_relation_edges(books), delinquent_customers)
        .withColumns(parse_account_label("node"))
        .select(*ACCOUNT_KEY, "hops", col("origin").alias("nearest_customer_code"))
    )
