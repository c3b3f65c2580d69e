"""Streams end at the batch result, however their rows arrive and wherever they are stopped."""

from contextlib import contextmanager
from datetime import date
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from duebook import streaming
from duebook.operators import open_items
from duebook.sources import stored
from duebook.sources.schemas import DOCUMENTS, CHANGE_FEED, HEADERS, LEDGER, PAYMENTS
from duebook.streaming import balances, debts, invoices, runner
from duebook.streaming.runner import Pace
from tests.awkward import generate_edge_case_tables
from tests.builders import account, document, payment, posting, relation, write_books
from tests.compare import assert_matches_sql, collect_rows

STREAMED_TABLES = [
    table.name for table in (DOCUMENTS, LEDGER, PAYMENTS, HEADERS, CHANGE_FEED)
]

# Each stream with the table that it writes last in a batch.
LAST_WRITES = {
    streaming.stream_hourly_feed_control: "hourly_feed_control",
    streaming.stream_invoice_header_match: "waiting_invoices",
    streaming.stream_latest_document_change: "latest_document_changes",
    streaming.stream_ledger_balances: "customer_balances",
    streaming.stream_open_items: "open_items",
    streaming.stream_unsettled_invoices: "unsettled_invoices",
}


@contextmanager
def stop_after_the_batch():
    yield
    raise InterruptedError("stopped after all writes, with the batch not yet committed")


@pytest.mark.parametrize("stream", LAST_WRITES)
def test_shuffled_files_and_stops_change_nothing(
    spark, tmp_path, monkeypatch, stop_before_writing, stream
):
    monkeypatch.setattr(stored, "FOLDERS_PER_FOLD", 2)
    tables = generate_edge_case_tables()
    folder = tmp_path / "books"
    for name in STREAMED_TABLES:
        Random(name).shuffle(tables[name])
    first, *later = [
        {name: tables[name][part::3] for name in STREAMED_TABLES} for part in range(3)
    ]

    def catch_up():
        return stream(
            spark,
            str(folder),
            target=f"{tmp_path}/target",
            pace=Pace(files_per_batch=1),
        )

    write_books(folder, {**tables, **first})
    assert_matches_sql(catch_up(), stream.__name__, folder)
    for delivery in later:
        write_books(folder, delivery)
    stop_before_writing(LAST_WRITES[stream])
    with pytest.raises(StreamingQueryException, match="stopped before"):
        catch_up()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="after"
    ):
        patch.setattr(runner, "scratch_scope", stop_after_the_batch)
        catch_up()
    assert_matches_sql(catch_up(), stream.__name__, folder)


def test_a_vendors_postings_close_and_reopen_a_customers_items(spark, tmp_path):
    def deliver(**tables):
        books = write_books(tmp_path / "books", tables)
        items = streaming.stream_open_items(spark, books, target=f"{tmp_path}/target")
        return collect_rows(items, "remaining_invoice_balance")

    assert deliver(
        account_master=[account("A")],
        account_relations=[relation("V", "A")],
        account_transactions=[document("A", 100)],
        general_ledger=[posting("A", 100)],
    ) == [(100,)]
    assert deliver(general_ledger=[posting("V", None, 100, type_code=1)]) == []
    assert deliver(general_ledger=[posting("V", 30, type_code=1)]) == [(30,)]


def test_a_late_older_debt_reopens_a_settled_one(spark, tmp_path):
    def deliver(**tables):
        books = write_books(tmp_path / "books", tables)
        debts = streaming.stream_unsettled_invoices(
            spark, books, target=f"{tmp_path}/target"
        )
        return collect_rows(debts, "current_balance", "open_amount")

    assert deliver(payments=[payment("A", 100, "2025-01-01")]) == []
    assert deliver(account_transactions=[document("A", 100, "2025-06-01")]) == []
    assert deliver(account_transactions=[document("A", 40, "2025-05-01")]) == [
        (100, 40)
    ]


def test_a_stream_refuses_a_source_without_its_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="general_ledger"):
        streaming.stream_ledger_balances(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("stream", "module", "chooser", "history", "needed"),
    [
        (
            streaming.stream_open_items,
            open_items,
            "since",
            balances.RECEIVED_DOCUMENTS,
            3,
        ),
        (streaming.stream_unsettled_invoices, debts, "since", debts.DEBTS, 2),
        (
            streaming.stream_invoice_header_match,
            invoices,
            "covering",
            invoices.RECEIVED_HEADERS,
            2,
        ),
    ],
)
def test_a_small_batch_skips_closed_history_despite_a_stray_old_row(
    spark, tmp_path, monkeypatch, stream, module, chooser, history, needed
):
    def deliver(**tables):
        stream(
            spark, write_books(tmp_path / "books", tables), target=f"{tmp_path}/target"
        )

    months = {n * 10**6: date(2023 + n // 12, n % 12 + 1, 9) for n in range(24)}
    deliver(
        account_master=map(account, "AB"),
        account_transactions=[
            document("A", 9, on, application_id=n) for n, on in months.items()
        ],
        invoice_headers=[{"invoice_header_id": number} for number in months],
        general_ledger=[posting("A", 10), posting("B", 1)],
    )
    choose, filters = getattr(module, chooser), []

    def note(*arguments):
        filters.append(choose(*arguments))
        return filters[-1]

    monkeypatch.setattr(module, chooser, note)
    new = document("A", 9, "2025-01-09", application_id=max(months))
    deliver(
        account_transactions=[new, document("B", 1, "2022-02-01", application_id=0)]
    )
    received = stored.StoredTable(spark, f"{tmp_path}/target", history).read()
    assert received.filter(filters[0]).count() == needed


def test_after_twenty_batches_folders_are_few_and_history_is_skipped(
    spark, tmp_path, monkeypatch
):
    """Every invoice comes one batch before its header, but the last comes twenty after."""
    choose, filters = invoices.covering, []

    def note(*arguments):
        filters.append(choose(*arguments))
        return filters[-1]

    def deliver(header: int, invoice_of: int) -> str:
        return write_books(
            tmp_path / "books",
            {
                DOCUMENTS.name: [document("A", 9, application_id=invoice_of * 10**6)],
                HEADERS.name: [{"invoice_header_id": header * 10**6}],
            },
        )

    def catch_up(books: str):
        options = {"target": f"{tmp_path}/target", "pace": Pace(files_per_batch=1)}
        return streaming.stream_invoice_header_match(spark, books, **options)

    monkeypatch.setattr(invoices, "covering", note)
    for number in range(20):
        books = deliver(header=number, invoice_of=number + 1)
    assert catch_up(books).count() == 19
    assert catch_up(deliver(header=20, invoice_of=0)).count() == len(filters) == 21

    tables = (
        invoices.RECEIVED_HEADERS,
        invoices.MATCHED_INVOICES,
        invoices.WAITING_INVOICES,
    )
    kept = [
        stored.StoredTable(spark, f"{tmp_path}/target", table).read()
        for table in tables
    ]
    for rows in kept:
        assert len({name.rsplit("/", 1)[0] for name in rows.inputFiles()}) <= 8
    assert kept[0].filter(filters[-1]).count() == 1
