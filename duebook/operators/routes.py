"""Routes map an account's documents to the customers they appear under and the balance to use."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from duebook.functions.accounts import is_customer, is_vendor
from duebook.operators.balances import customer_balances, debit_balances
from duebook.operators.joins import skew_join, stack
from duebook.sources.books import Books
from duebook.sources.schemas import ACCOUNT_KEY

OWN_SECTION = 1
RELATED_SECTION = 2


def _relations_by_account(relations: DataFrame) -> DataFrame:
    return relations.select(
        col("vendor_type_code").alias("account_type_code"),
        col("vendor_code").alias("account_id"),
        col("account_id").alias("customer_code"),
    )


def build_document_routes(books: Books) -> DataFrame:
    """Map each account to the ``customer_code`` and ``section_no`` its documents appear under.

    A customer's documents appear in its own section. An account referenced by a relation also
    appears in the related section of that relation's customer if its id matches a known vendor;
    ``payment_term`` then comes from the vendor. Accounts with an empty id are excluded.
    """
    master = books.master.filter(col("account_id") != "")
    own_routes = master.filter(is_customer()).select(
        *ACCOUNT_KEY, col("account_id").alias("customer_code"), "payment_term"
    )
    related_routes = (
        _relations_by_account(books.relations)
        .distinct()
        .join(
            master.filter(is_vendor()).select("account_id", "payment_term"),
            "account_id",
        )
    )
    return stack(
        own_routes.withColumn("section_no", lit(OWN_SECTION)),
        related_routes.withColumn("section_no", lit(RELATED_SECTION)),
    )


def get_routes_with_balance(
    books: Books, balances: DataFrame | None = None, balance_of: str = "account_id"
) -> DataFrame:
    """Return the routes that have a positive ``total_balance``.

    ``balance_of`` is the join key for the balance. It defaults to the id of the document's own
    account, even for vendor documents; ``customer_code`` uses the related customer's balance.
    ``balances`` defaults to the balances computed from ``books.ledger``.
    """
    if balance_of not in ("account_id", "customer_code"):
        raise ValueError(
            f"balance_of must be account_id or customer_code, got {balance_of!r}"
        )
    if balances is None:
        balances = customer_balances(books.ledger, books.relations)
    return skew_join(
        build_document_routes(books), debit_balances(balances, balance_of), [balance_of]
    )


def get_candidate_listings(books: Books) -> DataFrame:
    """Pair each document with every candidate ``customer_code``, without reading the ledger."""
    documents = books.documents.select("transaction_id", *ACCOUNT_KEY)
    own_documents = documents.filter(is_customer()).withColumn(
        "customer_code", col("account_id")
    )
    related_documents = documents.join(
        _relations_by_account(books.relations).distinct(), list(ACCOUNT_KEY)
    )
    return stack(own_documents, related_documents)
