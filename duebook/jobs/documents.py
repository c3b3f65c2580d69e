"""Keep a stored copy of the document table in sync with the change feed.

Both jobs can share one ``target``. After the initial full load, only changes are written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from duebook.functions.money import or_zero
from duebook.jobs.feed import FeedIntake
from duebook.operators.joins import stack
from duebook.operators.ordered import SkewAwareGroups, running_count
from duebook.session import run_concurrently
from duebook.sources.books import Books, Source, open_books
from duebook.sources.schemas import DOCUMENTS, ID, INSERT, Table
from duebook.sources.stored import StoredTable
from duebook.sources.workspace import make_unique_path

ISSUED_IDS = Table(
    "issued_ids", {"change_id": ID, "transaction_id": ID}, key=("change_id",)
)


def merge_transaction_changes(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Merge the feed's accepted updates and deletes, and return the stored document table.

    The change with the highest ID is used for each document, and updates are applied as upserts.
    Only changes received since the last run into ``target`` are written.
    """
    target = target or make_unique_path(spark, "documents")
    documents, intake = _copy_documents_and_ingest_feed(
        spark, open_books(spark, source), target
    )
    documents.merge(intake.corrections(intake.news_for(documents)), intake.progress())
    return documents.read()


def append_new_documents(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Append the feed's accepted inserts with the next available IDs and return the stored rows.

    IDs are assigned consecutively in change ID order. They are persisted before any document is
    written, so a restart reuses the same IDs.
    """
    target = target or make_unique_path(spark, "documents")
    documents, intake = _copy_documents_and_ingest_feed(
        spark, open_books(spark, source), target
    )
    issued_ids = StoredTable(spark, target, ISSUED_IDS)
    inserts = (
        intake.accepted.read()
        .filter(col("change_type") == INSERT)
        .drop("transaction_id")
    )

    pending = inserts.select("change_id").join(
        issued_ids.read(), "change_id", "left_anti"
    )
    numbered = SkewAwareGroups.single(pending, "change_id").accumulate(
        pending, ["change_id"], position=running_count()
    )
    last_id = _max_transaction_id(
        documents, issued_ids, intake.accepted, intake.rejected
    )
    issued_ids.append(
        numbered.withColumn("transaction_id", col("position") + last_id),
        f"ids_for_{intake.progress()}",
    )

    committed_tags = documents.tags()
    for tag in issued_ids.tags():
        if tag not in committed_tags:
            documents.append(issued_ids.written(tag).join(inserts, "change_id"), tag)
    stored = issued_ids.read().join(
        documents.written(*issued_ids.tags()), "transaction_id"
    )
    return stored.select("change_id", *DOCUMENTS.columns)


def _copy_documents_and_ingest_feed(
    spark: SparkSession, books: Books, target: str
) -> tuple[StoredTable, FeedIntake]:
    documents = StoredTable(spark, target, DOCUMENTS)
    intake = FeedIntake(spark, target)
    run_concurrently(
        spark,
        lambda: documents.replace(books.documents, "copy"),
        lambda: intake.take(books),
    )
    return documents, intake


def _max_transaction_id(*tables: StoredTable) -> int:
    ids = stack(*(table.read().select("transaction_id") for table in tables))
    return ids.agg(or_zero(F.max("transaction_id"))).first()[0]
