"""Structured Streaming jobs that incrementally update stored tables as extract files arrive.

Each job streams Parquet extracts from the ``source`` directory, writes its tables and checkpoint
to ``target``, and returns its main table once all available data is processed. Restarting with the
same ``target`` resumes from the checkpoint. Late postings must never be dropped, so there are no
watermarks. ``pace`` sets the micro-batch size and whether the job keeps running.
"""

from duebook.streaming.balances import stream_ledger_balances, stream_open_items
from duebook.streaming.debts import stream_unsettled_invoices
from duebook.streaming.feed import (
    stream_hourly_feed_control,
    stream_latest_document_change,
)
from duebook.streaming.invoices import stream_invoice_header_match

__all__ = [
    "stream_hourly_feed_control",
    "stream_invoice_header_match",
    "stream_latest_document_change",
    "stream_ledger_balances",
    "stream_open_items",
    "stream_unsettled_invoices",
]
