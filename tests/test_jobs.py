"""What the load and refresh jobs store, and how they recover from a stop."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from duebook import Books, jobs
from duebook.jobs.archive import ENTRY_KINDS
from duebook.jobs.database import ReceivablesDatabase
from duebook.jobs.feed import FeedIntake
from duebook.operators.open_items import OPEN_ITEMS
from duebook.plans import quality, report
from duebook.sources.schemas import (
    ATTRIBUTES,
    DOCUMENTS,
    EXTRACTS,
    CHANGE_FEED,
    LEDGER,
    PROFILES,
)
from duebook.sources.stored import StoredTable
from duebook.sources.workspace import StagedRows
from tests.builders import (
    account,
    change,
    code,
    document,
    payment,
    posting,
    read_tables,
    write_books,
)
from tests.compare import assert_matches_sql, collect_rows


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def run_after_a_stop(spark, awkward_books, target, stop_before_writing):
    """Stop a job before it writes a table, then run it twice more; both must give its result."""

    def run(job, table_name):
        stop_before_writing(table_name)
        with pytest.raises(InterruptedError):
            job(spark, awkward_books, target=target)
        for _ in range(2):
            result = job(spark, awkward_books, target=target)
            assert_matches_sql(result, job.__name__, awkward_books)

    return run


def test_rejected_changes_are_quarantined_unchanged(
    spark, awkward_books, target, run_after_a_stop
):
    run_after_a_stop(jobs.load_transaction_feed, "rejected_changes")
    rejected = collect_rows(
        FeedIntake(spark, target).rejected.read(), *CHANGE_FEED.columns
    )
    assert rejected and set(rejected) < set(
        collect_rows(Books.from_folder(spark, awkward_books).feed)
    )


def test_new_documents_keep_their_ids_over_stops_and_deliveries(
    spark, tmp_path, target, stop_before_writing
):
    def deliver(*changes, **tables):
        books = write_books(tmp_path / "books", {"transaction_feed": changes, **tables})
        appended = jobs.append_new_documents(spark, books, target=target)
        return collect_rows(appended, "change_id", "transaction_id")

    first = [
        change(8, "I", None),
        change(5, "I", None),
        change(6, "I", None, amount_debit="x"),
    ]
    existing = [document("A", 1, transaction_id=100)]
    assert deliver(*first, account_transactions=existing) == [(5, 101), (8, 102)]
    stop_before_writing(DOCUMENTS.name)
    with pytest.raises(InterruptedError):
        deliver(change(5, "I", None), change(2, "I", None))
    assert (
        deliver(change(1, "I", None))
        == deliver()
        == [(1, 104), (2, 103), (5, 101), (8, 102)]
    )
    stored = StoredTable(spark, target, DOCUMENTS).read()
    assert collect_rows(stored, "transaction_id") == [
        (number,) for number in range(100, 105)
    ]


def test_merging_restarts_to_the_same_table(run_after_a_stop):
    run_after_a_stop(jobs.merge_transaction_changes, "accepted_changes")


def test_a_late_older_change_does_not_undo_a_newer_one(spark, tmp_path, target):
    def deliver(*changes):
        books = write_books(tmp_path / "books", {"transaction_feed": changes})
        merged = jobs.merge_transaction_changes(spark, books, target=target)
        return collect_rows(merged, "transaction_id", "current_balance")

    assert deliver(change(5, "D", 1), change(6, "U", 2, current_balance="6")) == [
        (2, 6)
    ]
    late = [change(number, "U", number, current_balance="1") for number in (1, 2, 3)]
    assert deliver(*late) == [(2, 6), (3, 1)]


def test_refreshed_items_equal_a_full_run_on_the_corrected_documents(
    spark, awkward_books, target, run_after_a_stop
):
    run_after_a_stop(jobs.refresh_open_items, "open_item_movements")
    corrected = {DOCUMENTS.name: jobs.merge_transaction_changes(spark, awkward_books)}
    books = Books.from_folder(spark, awkward_books).replacing(corrected)
    expected = report.open_items(spark, books)
    assert collect_rows(StoredTable(spark, target, OPEN_ITEMS).read()) == collect_rows(
        expected
    )


def test_refreshing_payment_days_keeps_links_and_attributes(
    spark, awkward_books, target, run_after_a_stop
):
    run_after_a_stop(jobs.refresh_average_payment_days, PROFILES.name)
    kept = (*PROFILES.key, "address_link_id", *ATTRIBUTES)
    before = set(collect_rows(Books.from_folder(spark, awkward_books).profiles, *kept))
    after = set(collect_rows(StoredTable(spark, target, PROFILES).read(), *kept))
    assert before <= after and all(set(row[2:]) == {None} for row in after - before)


def test_publishing_restarts_without_partial_or_doubled_dates(run_after_a_stop):
    run_after_a_stop(jobs.publish_aging_reports, "20260201")


def test_publishing_a_date_again_replaces_only_that_date(spark, make_books, target):
    def publish(balance, *dates):
        books = make_books(
            account_master=[account("A")],
            account_transactions=[document("A", 100)],
            general_ledger=[posting("A", balance)],
        )
        totals = jobs.publish_aging_reports(
            spark, books, target=target, balance_dates=dates
        )
        return collect_rows(totals, "balance_date", "open_amount")

    january = date(2026, 1, 1)
    february = date(2026, 2, 1)
    assert publish(80, january, february) == [(january, 80), (february, 80)]
    assert publish(30, february) == [(january, 80), (february, 30)]
    assert publish(0, january) == [(february, 30)]


def test_the_loaded_database_has_no_orphans_and_serves_the_report(
    spark, awkward_books, make_books, target, stop_before_writing
):
    stop_before_writing("account_master")
    with pytest.raises(InterruptedError):
        jobs.load_receivables_database(spark, awkward_books, target=target)
    result = jobs.aging_report_from_database(spark, awkward_books, target=target)

    database = ReceivablesDatabase(spark, target)
    counts = database.row_counts(Books.from_folder(spark, awkward_books))
    assert_matches_sql(counts, "load_receivables_database", awkward_books)
    assert quality.orphan_rows(spark, database.books()).isEmpty()
    loaded = {
        name: database.books().read(table).toArrow().to_pylist()
        for name, table in EXTRACTS.items()
        if table is not CHANGE_FEED
    }
    extracts = make_books(
        **{**loaded, **read_tables(awkward_books, "code_definitions")}
    )
    assert_matches_sql(result, "aging_report", extracts)


def test_the_quarantine_names_the_rule_that_each_row_broke(spark, make_books, target):
    books = make_books(
        code_definitions=[
            code("customer_type", digits, "Bayi") for digits in ("1", "01")
        ],
        account_master=[
            *[account("twice", customer_type_code=1)] * 2,
            account("untyped", customer_type_code=2),
            account("disputed", payment_term=1),
            account("disputed", payment_term=2),
        ],
        general_ledger=[posting("twice", 1), posting("untyped", 1)],
    )
    database = ReceivablesDatabase(spark, target)
    database.load(Books.from_folder(spark, books))
    held_back = collect_rows(database.quarantine.read())
    assert [(*row[:3], json.loads(row[3]).get("account_id")) for row in held_back] == [
        (
            "account_master",
            "customer_type_code not in customer_type_definitions",
            1,
            "untyped",
        ),
        ("account_master", "key held by different rows", 1, "disputed"),
        ("account_master", "key held by different rows", 1, "disputed"),
        ("account_master", None, 2, "twice"),
        ("customer_type_definitions", "missing or malformed key", 1, None),
        ("general_ledger", "account_id not in account_master", 1, "untyped"),
    ]
    assert collect_rows(database.table("general_ledger").read(), "account_id") == [
        ("twice",)
    ]


def test_a_delivery_writes_only_its_own_changes(spark, tmp_path, target):
    def deliver(*changes):
        books = write_books(tmp_path / "books", {"transaction_feed": changes})
        jobs.merge_transaction_changes(spark, books, target=target)
        stored = StoredTable(spark, target, DOCUMENTS)
        return collect_rows(stored.written(stored.tags()[-1]), "transaction_id")

    assert (
        len(deliver(*(change(100 + number, "U", number) for number in range(100))))
        == 100
    )
    assert deliver(change(300, "D", 7), change(1, "D", 8)) == [(7,)]


def test_open_items_follow_a_document_through_several_deliveries(
    spark, tmp_path, target
):
    def deliver(*changes, **tables):
        books = write_books(tmp_path / "books", {"transaction_feed": changes, **tables})
        moved = jobs.refresh_open_items(spark, books, target=target)
        stored = StoredTable(spark, target, OPEN_ITEMS).read()
        item = ("customer_code", "transaction_id")
        return collect_rows(moved, *item, "movement"), collect_rows(stored, *item)

    def put(change_id, transaction_id, customer):
        return change(
            change_id, "U", transaction_id, **account(customer), current_balance="100"
        )

    assert deliver(
        put(1, 1, "B"),
        account_master=map(account, "ABC"),
        account_transactions=[document("A", 100, transaction_id=1)],
        general_ledger=[posting(customer, 100) for customer in "ABC"],
    ) == ([("A", 1, "closed"), ("B", 1, "opened")], [("B", 1)])
    assert deliver(put(2, 1, "C"), put(3, 2, "A")) == (
        [("A", 2, "opened"), ("B", 1, "closed"), ("C", 1, "opened")],
        [("A", 2), ("C", 1)],
    )
    deletions = change(4, "D", 1), change(5, "D", 2)
    assert deliver(*deletions) == ([("A", 2, "closed"), ("C", 1, "closed")], [])


def test_the_ledger_is_posted_each_change_once(
    spark, tmp_path, target, stop_before_writing
):
    def deliver(*changes, **tables):
        books = write_books(tmp_path / "books", {"transaction_feed": changes, **tables})
        return collect_rows(jobs.post_changes_to_ledger(spark, books, target=target))

    huge = 9_000_000_000_000_000
    assert deliver(
        change(1, "U", 1, **account("B"), amount_debit="80"),
        change(2, "I", None, amount_credit="5"),
        change(3, "I", None, **account("unknown"), amount_debit="1"),
        account_master=map(account, "AB"),
        account_transactions=[document("A", 100, transaction_id=1, amount_debit=100)],
        general_ledger=[{**posting("A", 130), "ledger_id": 10}],
    ) == [(3, "A", 130, -100, 30), (3, "B", 0, 80, 80), (None, None, 0, -5, -5)]
    stop_before_writing(LEDGER.name)
    with pytest.raises(InterruptedError):
        deliver(change(4, "D", 1))
    large = [
        change(number, "I", None, **account("A"), amount_debit=str(huge))
        for number in (5, 6)
    ]
    expected = [(3, "A", 130, 2 * huge - 100, 2 * huge + 30), (None, None, 0, -5, -5)]
    assert deliver(*large) == deliver() == expected
    stored = StoredTable(spark, target, LEDGER).read()
    assert collect_rows(stored, "ledger_id") == [(number,) for number in range(10, 17)]


def test_closing_in_steps_and_after_a_stop_stores_every_row_once(
    spark, make_books, target, stop_before_writing
):
    books = make_books(
        account_transactions=[
            document("A", 100, "2025-01-10", transaction_id=1),
            document("A", 100, "2025-05-10", transaction_id=2),
            document("A", 100, "2025-12-31", transaction_id=3),
            document("A", 0, "2025-01-01", transaction_id=4),
            document("A", None, None, transaction_id=5),
            document("B", -70, "2025-03-01", transaction_id=6),
            document("B", 30, "2025-09-01", transaction_id=7),
        ],
        payments=[
            payment("A", 150, "2025-06-01", payment_id=1),
            payment("A", 60, "2025-12-31", payment_id=2),
            payment("A", 90, "2026-01-01", payment_id=3),
            payment("A", -5, "2025-02-01", payment_id=4),
        ],
    )

    def close(**options):
        live = jobs.archive_settled_history(spark, books, **options)
        return collect_rows(
            live, "entry_kind", "entry_id", "entry_amount", "carried_amount"
        )

    stop_before_writing("live_payments")
    with pytest.raises(InterruptedError):
        close(closing_date="20250630", target=target)
    expected = [
        ("document", 3, 100, 90),
        ("document", 4, 0, 0),
        ("document", 5, None, None),
        ("document", 6, -70, -40),
        ("payment", 3, 90, 90),
        ("payment", 4, -5, -5),
    ]
    assert close(target=target) == close() == expected
    for kind in ENTRY_KINDS:
        archived, live = (
            StoredTable(spark, target, t).read() for t in (kind.archived, kind.live)
        )
        stored = archived.union(live.drop("carried_amount"))
        assert collect_rows(stored) == collect_rows(
            Books.from_folder(spark, books).read(kind.table)
        )


def test_closing_reads_whole_documents_once_for_both_tables(spark, make_books):
    folder = make_books(
        account_transactions=[document("A", 100), document("A", 100)],
        payments=[payment("A", 150, "2025-12-20")],
    )
    books = Books.from_folder(spark, folder)
    reads = spark.sparkContext.accumulator(0)

    @udf
    def counted(text):
        reads.add(1)
        return text

    documents = books.documents.withColumn(
        "line_description", counted("line_description")
    )
    live = jobs.archive_settled_history(
        spark, books.replacing({DOCUMENTS.name: documents})
    )
    assert collect_rows(live, "carried_amount") == [(50,)]
    assert reads.value == 2


def test_closing_matches_rows_by_id_even_if_ids_are_missing_or_repeat(
    spark, make_books, target
):
    books = make_books(
        account_transactions=[
            document("A", 30, "2025-01-01", transaction_id=None),
            document("A", 100, "2025-02-01", transaction_id=1),
            document("B", 10, "2025-02-01", transaction_id=2),
            document("B", 10, "2026-02-01", transaction_id=2),
            document(None, 7, transaction_id=3),
        ],
        payments=[payment("A", 50, "2025-06-01", payment_id=1)],
    )
    live = jobs.archive_settled_history(spark, books, target=target)
    assert collect_rows(live, "entry_id", "carried_amount") == [
        (1, 80),
        *[(2, 10)] * 4,
        (3, 7),
    ]
    assert [
        StoredTable(spark, target, kind.archived).read().count() for kind in ENTRY_KINDS
    ] == [0, 1]
    tables = [each for kind in ENTRY_KINDS for each in (kind.archived, kind.live)]
    assert all(
        StoredTable(spark, target, each).tags() == ["20251231"] for each in tables
    )


def test_files_moved_just_before_a_stop_do_not_count(
    spark, make_books, target, monkeypatch
):
    books = make_books(
        account_transactions=[document("A", 100), document("A", 100)],
        payments=[payment("A", 150, "2025-12-20")],
    )

    def move_and_stop(rows, destination):
        Path(destination).parent.mkdir(exist_ok=True)
        Path(rows.folder).rename(destination)
        raise InterruptedError("stopped before the marker")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StagedRows, "publish", move_and_stop)
        jobs.archive_settled_history(spark, books, target=target)
    archives = [StoredTable(spark, target, kind.archived) for kind in ENTRY_KINDS]
    assert not any(archive.exists() for archive in archives)

    live = jobs.archive_settled_history(spark, books, target=target)
    assert collect_rows(live, "carried_amount") == [(50,)]
    assert [archive.read().count() for archive in archives] == [1, 1]
    assert not list(Path(target).glob("*/_staged_*"))
