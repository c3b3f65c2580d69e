"""Document anomaly scores and their top contributing features, for audit sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    count,
    datediff,
    dayofweek,
    greatest,
    length,
    lit,
    log2,
    posexplode,
    rint,
    signum,
    struct,
    when,
    xxhash64,
)

from duebook.functions.accounts import is_invoice
from duebook.functions.money import net_debit
from duebook.functions.numbers import signed_log_bucket
from duebook.operators.joins import salted_join, skew_join
from duebook.operators.ordered import SkewAwareGroups, running_count
from duebook.sources.books import Books, Source, open_books
from duebook.sources.schemas import ACCOUNT_KEY
from duebook.sources.workspace import materialize

OUTPUT_COLUMNS = (
    "transaction_id",
    *ACCOUNT_KEY,
    "transaction_date",
    "application_code",
    "current_balance",
)

# Control characters, emoji and other symbols that are rare in manually entered text.
UNUSUAL_CHARACTER_PATTERN = r"[\p{C}\p{So}]"

# Broadcast the rarity scores if there are at most this many distinct values across all features.
MAX_BROADCAST_CASES = 1_000_000


def posting_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's ``anomaly_score``, its ``rank_no`` by score and its ``rarest_trait``.

    Each feature contributes log2(count of the most frequent value / count of the document's value)
    within the peer group. A document with the most frequent value for every feature scores 0.
    """
    features = _build_features()
    documents = materialize(
        _with_context(open_books(spark, source)).select(
            *OUTPUT_COLUMNS,
            *(
                struct(
                    xxhash64(lit(name), group_col).alias("among"),
                    xxhash64(xxhash64(lit(name), group_col), value).alias("case"),
                ).alias(name)
                for name, (value, group_col) in features.items()
            ),
        )
    )
    feature_values = documents.select(
        posexplode(array(*features)).alias("trait", "held")
    )
    counts = feature_values.groupBy("trait", "held.among", "held.case").count()
    max_counts = counts.groupBy("among").agg(F.max("count").alias("most"))
    rarity_scores = materialize(
        skew_join(counts, max_counts, ["among"]).select(
            "trait", "case", "count", log2(col("most") / col("count")).alias("points")
        )
    )
    # Most documents share a feature's most frequent value, so a plain shuffle join would be skewed.
    can_broadcast = rarity_scores.count() <= MAX_BROADCAST_CASES
    for index, name in enumerate(features):
        documents = documents.withColumn("case", col(f"{name}.case"))
        if can_broadcast:
            documents = documents.join(broadcast(rarity_scores), "case")
        else:
            feature_scores = rarity_scores.filter(col("trait") == index)
            documents = salted_join(
                documents, feature_scores, ["case"], "count", ["transaction_id"]
            )
        documents = documents.drop(name, "trait", "case", "count").withColumnRenamed(
            "points", name
        )

    max_score = greatest(*features)
    rarest_feature = lit(list(features))[
        array_position(array(*features), max_score) - 1
    ]
    scored = materialize(
        documents.select(
            *OUTPUT_COLUMNS,
            sum(map(col, features)).alias("anomaly_score"),
            when(max_score > 0, rarest_feature).alias("rarest_trait"),
        )
    )
    ranked = SkewAwareGroups.single(scored, "transaction_id").accumulate(
        scored.withColumn("highest_first", -col("anomaly_score")),
        ["highest_first", "transaction_id"],
        rank_no=running_count(),
    )
    return ranked.drop("highest_first")


def _build_features() -> dict[str, tuple[Column, str]]:
    """Map each feature name to its expression and the column that defines its peer groups."""
    amount = col("current_balance")
    text = col("line_description")
    granted_days = datediff("payment_due_date", "transaction_date").cast("bigint")
    type_col = "account_type_code"
    source_col = "application_code"
    return {
        "account": (col("is_known"), type_col),
        "source": (col(source_col), type_col),
        "office": (struct("company_code", "office_code"), type_col),
        "size": (rint(log2(F.abs(amount)) - col("usual_size")).cast("int"), type_col),
        "sign": (signum(amount), type_col),
        "amounts_agree": (amount == net_debit(), source_col),
        "weekday": (dayofweek("transaction_date"), source_col),
        "due_date": (signed_log_bucket(granted_days - col("payment_term")), source_col),
        "header_date": (
            signed_log_bucket(datediff("invoice_date", "transaction_date")),
            source_col,
        ),
        "text": (
            struct(
                signed_log_bucket(length(text)), text.rlike(UNUSUAL_CHARACTER_PATTERN)
            ),
            source_col,
        ),
    }


def _with_context(books: Books) -> DataFrame:
    """Enrich documents with the header date and the account's payment term and mean log2 amount."""
    accounts = books.master.select(
        *ACCOUNT_KEY, "payment_term", lit(True).alias("is_known")
    )
    mean_log_amount = F.round(avg(log2(F.abs("current_balance"))), 2).alias(
        "usual_size"
    )
    header_id = when(is_invoice(), col("application_id"))
    documents = books.documents.withColumn("invoice_header_id", header_id)

    def join_lookup(
        df: DataFrame, keys: list[str], lookup: DataFrame, *aggs: Column
    ) -> DataFrame:
        key_stats = documents.groupBy(*keys).agg(count("*").alias("holders"), *aggs)
        key_stats = materialize(key_stats.join(lookup, keys, "left"))
        return salted_join(df, key_stats, keys, "holders", ["transaction_id"]).drop(
            "holders"
        )

    header_dates = books.headers.select("invoice_header_id", "invoice_date")
    enriched_documents = join_lookup(documents, ["invoice_header_id"], header_dates)
    return join_lookup(enriched_documents, list(ACCOUNT_KEY), accounts, mean_log_amount)
