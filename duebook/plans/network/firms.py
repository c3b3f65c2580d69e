"""Entity resolution: find accounts of the same firm, whose balance is split until they are linked."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    greatest,
    length,
    lit,
    nullif,
    posexplode,
    some,
    struct,
    to_json,
    when,
    xxhash64,
)

from duebook.functions.accounts import account_label, is_customer
from duebook.functions.text import normalize_name, or_empty
from duebook.operators.graphs import connected_components
from duebook.operators.joins import all_of, skew_join
from duebook.operators.lookups import get_account_names, get_profiles_with_address
from duebook.operators.similarity import find_similar_records, find_similar_texts
from duebook.plans.network.groups import build_relation_edges
from duebook.sources.books import Books, Source, open_books
from duebook.sources.schemas import ACCOUNT_KEY, CUSTOMER_TYPE_CODE, DEFAULT_LANGUAGE
from duebook.sources.workspace import materialize

MAX_EDITS = 2

# Name match thresholds in edits per character: possible (exclusive) and confident (inclusive).
POSSIBLE_MATCH_EDIT_RATIO = 0.2
CONFIDENT_MATCH_EDIT_RATIO = 0.1

# Attributes used to match accounts to the same firm, strongest first. Any two are sufficient. A
# single-attribute rule applies only if the matched accounts agree on all other non-null attributes.
MATCH_ATTRIBUTES = ("tax_number", "name", "address")
MATCH_RULES = (
    ("tax_number", "name"),
    ("tax_number", "address"),
    ("name", "address"),
    ("tax_number",),
    ("name",),
)


def similar_account_names(
    spark: SparkSession,
    source: Source,
    *,
    language: str = DEFAULT_LANGUAGE,
    max_edits: int = MAX_EDITS,
) -> DataFrame:
    """Return customer pairs whose names are within ``max_edits``, ignoring case and accents."""
    names = (
        get_account_names(open_books(spark, source), language)
        .filter(is_customer())
        .select(
            col("account_id").alias("holder"),
            normalize_name("account_name").alias("text"),
        )
        .filter(col("text") != "")
    )
    return find_similar_records(materialize(names), max_edits).withColumnsRenamed(
        {"holder_a": "account_id_a", "holder_b": "account_id_b"}
    )


def resolve_duplicate_accounts(
    spark: SparkSession, source: Source, *, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Return the accounts of each multi-account firm, with match ``evidence`` and a ``proposal``.

    A firm's canonical account is its lowest customer account, or its lowest account if it has no
    customer account. That account is marked ``keep``, and others on the same side (customer or
    vendor) are marked ``merge``. Remaining vendor accounts are marked ``related`` if already
    related to one of the firm's customers, and ``add_relation`` otherwise.

    Names match if they are at most two edits apart and the edit ratio is below 0.2. Above 0.1, as
    with any typo in a short name, the tax number or address must also match.
    """
    books = open_books(spark, source)
    edges = materialize(
        _build_match_key_edges(_build_match_attributes(books, language))
    )
    components = connected_components(
        edges.select(account_label().alias("a"), col("mark").alias("b"))
    )
    members = materialize(
        edges.groupBy(*ACCOUNT_KEY, "account_name")
        .agg(F.min("rank").alias("rank"))
        .join(components.drop("trail"), account_label() == col("node"))
    )
    canonical_accounts = members.groupBy("component").agg(
        F.min(struct(~is_customer(), "account_id", "account_type_code", "node")).alias(
            "head"
        ),
        count("*").alias("firm_size"),
    )
    related_vendors = (
        build_relation_edges(books)
        .join(members, col("b") == col("node"))
        .select(col("a").alias("node"), "component", lit(True).alias("is_related"))
        .distinct()
    )
    proposal = (
        when(col("node") == col("head.node"), "keep")
        .when(
            is_customer() | (col("head.account_type_code") != CUSTOMER_TYPE_CODE),
            "merge",
        )
        .when(col("is_related"), "related")
        .otherwise("add_relation")
    )
    evidence = lit([" and ".join(rule) for rule in MATCH_RULES])[col("rank")]
    members = members.join(related_vendors, ["node", "component"], "left")
    return skew_join(members, canonical_accounts, ["component"]).select(
        *ACCOUNT_KEY,
        "account_name",
        col("head.account_type_code").alias("firm_type_code"),
        col("head.account_id").alias("firm_account_id"),
        "firm_size",
        evidence.alias("evidence"),
        proposal.alias("proposal"),
    )


def _build_match_attributes(books: Books, language: str) -> DataFrame:
    """Return each account's ``MATCH_ATTRIBUTES``, null where unknown.

    Possible name matches share a canonical ``name``, and confident matches share a ``sure_name``.
    """

    def normalize_or_null(column: str) -> Column:
        return nullif(normalize_name(column), lit(""))

    addresses = get_profiles_with_address(books, ["tax_number", "city_code", "address"])
    accounts = materialize(
        books.master.join(get_account_names(books, language), list(ACCOUNT_KEY), "left")
        .join(addresses, list(ACCOUNT_KEY), "left")
        .select(
            *ACCOUNT_KEY,
            "account_name",
            normalize_or_null("tax_number").alias("tax_number"),
            normalize_or_null("account_name").alias("text"),
            concat(or_empty("city_code"), lit(" "), normalize_or_null("address")).alias(
                "address"
            ),
        )
    )
    pairs = materialize(
        find_similar_texts(accounts.select("text").dropna().distinct(), MAX_EDITS)
    )
    edit_ratio = col("edit_distance") / greatest(length("a"), length("b"))
    conditions = {
        "name": edit_ratio < POSSIBLE_MATCH_EDIT_RATIO,
        "sure_name": edit_ratio <= CONFIDENT_MATCH_EDIT_RATIO,
    }
    for column, is_match in conditions.items():
        name_clusters = connected_components(pairs.filter(is_match).select("a", "b"))
        clustered = accounts.join(name_clusters, col("text") == col("node"), "left")
        accounts = clustered.select(
            *accounts.columns, coalesce("component", "text").alias(column)
        )
    return accounts


def _build_match_key_edges(accounts: DataFrame) -> DataFrame:
    """Return an edge from each account to each shared match key (``mark``), with its rule ``rank``.

    Linking accounts to match keys rather than to each other avoids a pair explosion on common keys.
    """
    match_keys = [
        when(all_of(col(attr).isNotNull() for attr in attrs), to_json(struct(*attrs)))
        for attrs in (
            ("sure_name",) if rule == ("name",) else rule for rule in MATCH_RULES
        )
    ]
    edges = accounts.select("*", posexplode(array(*match_keys)).alias("rank", "mark"))
    edges = edges.filter(col("mark").isNotNull())
    is_composite = col("rank").isin(
        [rank for rank, rule in enumerate(MATCH_RULES) if len(rule) > 1]
    )
    hashes = [when(col(attr).isNotNull(), xxhash64(attr)) for attr in MATCH_ATTRIBUTES]
    is_consistent = all_of(
        F.min(attr_hash).eqNullSafe(F.max(attr_hash)) for attr_hash in hashes
    )
    valid_keys = (
        edges.groupBy("mark")
        .agg(
            ((count("*") > 1) & (some(is_composite) | is_consistent)).alias(
                "is_telling"
            )
        )
        .filter("is_telling")
    )
    return skew_join(edges, valid_keys, ["mark"]).select(
        *ACCOUNT_KEY, "account_name", "mark", "rank"
    )
