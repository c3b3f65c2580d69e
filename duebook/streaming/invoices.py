"""Streaming join of invoices to their headers, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit

from duebook.functions.accounts import is_invoice
from duebook.operators.changes import DELETED
from duebook.operators.joins import stack
from duebook.operators.lookups import with_process_text
from duebook.operators.skipping import covering
from duebook.sources.books import Books
from duebook.sources.schemas import (
    DATE,
    DEFAULT_LANGUAGE,
    DOCUMENTS,
    HEADERS,
    ID,
    TEXT,
    Table,
)
from duebook.sources.workspace import materialize
from duebook.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

# Header IDs are grouped into buckets of this width, with one range predicate per bucket.
IDS_PER_RANGE = 100_000

RECEIVED_HEADERS = Table(
    "received_headers",
    HEADERS.types_of("invoice_header_id", "invoice_date", "process_code"),
    HEADERS.key,
)
WAITING_INVOICES = Table(
    "waiting_invoices",
    {"transaction_id": ID, "invoice_header_id": ID, "transaction_date": DATE},
    DOCUMENTS.key,
)
MATCHED_INVOICES = Table(
    "matched_invoices",
    {**WAITING_INVOICES.columns, **RECEIVED_HEADERS.columns, "process_text": TEXT},
    DOCUMENTS.key,
)


def stream_invoice_header_match(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Join each invoice to its header once both have arrived, and add the process text.

    The delay between the two is unbounded, so a stream-stream join would keep every document in
    state indefinitely and send all of a header's documents to one task. Instead, only unmatched
    invoices are buffered, in a table. Each micro-batch reads only the header ID ranges that its
    invoices reference, and writes only changed rows.
    """
    job = StreamJob(spark, source, target, pace)
    books = Books.from_folder(spark, source)
    headers, waiting, matched = map(
        job.stored, (RECEIVED_HEADERS, WAITING_INVOICES, MATCHED_INVOICES)
    )
    linked_invoices_df = (
        job.read(DOCUMENTS)
        .filter(is_invoice() & col("application_id").isNotNull())
        .withColumnRenamed("application_id", "invoice_header_id")
        .select(*WAITING_INVOICES.columns)
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        is_header = col("transaction_id").isNull()
        headers.append_and_fold(batch_df.filter(is_header), tag, HEADERS.key)
        # Materialize for accurate size stats: broadcasting a small batch avoids shuffling headers.
        new_invoices_df = materialize(
            batch_df.filter(~is_header).select(*WAITING_INVOICES.columns)
        )
        (join_key,) = HEADERS.key
        range_filter = covering(
            new_invoices_df,
            floor(col(join_key) / IDS_PER_RANGE),
            {join_key: (join_key, join_key)},
        )
        resolved_df = waiting.read().join(headers.written(tag), join_key)
        matched_df = stack(
            new_invoices_df.join(headers.read().filter(range_filter), join_key),
            resolved_df,
        )
        matched.append_and_fold(
            with_process_text(matched_df, books, language), tag, DOCUMENTS.key
        )
        unmatched_df = new_invoices_df.join(
            matched.written(tag), "transaction_id", "left_anti"
        )
        changes_df = stack(unmatched_df, resolved_df.withColumn(DELETED, lit(True)))
        waiting.merge(changes_df.fillna(False, DELETED), tag)

    job.run(
        stack(linked_invoices_df, job.read(HEADERS).select(*RECEIVED_HEADERS.columns)),
        process_batch,
    )
    return matched.read()
