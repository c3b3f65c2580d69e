"""Tests for open items, covering hand-calculated cases and invariants."""

from collections import defaultdict
from random import Random

import pytest

from duebook import streaming
from duebook.plans import report
from tests.builders import account, document, payment, posting, relation, write_books
from tests.compare import assert_matches_sql, collect_rows

DECEMBER = "2025-12-10"
NOVEMBER = "2025-11-10"
OCTOBER = "2025-10-10"

# One customer per case: (balance, [(document date, reference, amount, expected open amount)]).
CASES = {
    "the oldest item is partly open": (
        250,
        [
            (DECEMBER, "I3", 100, 100),
            (NOVEMBER, "I2", 100, 100),
            (OCTOBER, "I1", 100, 50),
        ],
    ),
    "a filled balance leaves no item of zero": (
        200,
        [
            (DECEMBER, "I3", 100, 100),
            (NOVEMBER, "I2", 100, 100),
            (OCTOBER, "I1", 100, None),
        ],
    ),
    "tied documents shrink each other": (
        100,
        [(DECEMBER, "T", 60, 40), (DECEMBER, "T", 60, 40)],
    ),
    "tied documents can hide each other": (
        100,
        [(DECEMBER, "T", 120, None), (DECEMBER, "T", 120, None)],
    ),
    "a credit note reopens an older document": (
        80,
        [
            (DECEMBER, "I3", 100, 80),
            (NOVEMBER, "P1", -50, None),
            (OCTOBER, "I1", 100, 30),
        ],
    ),
    "a credit note reopens a document of its own day": (
        80,
        [
            (DECEMBER, "I3", 100, 80),
            (OCTOBER, "P1", -50, None),
            (OCTOBER, "I1", 100, 30),
        ],
    ),
    "a new credit note is an item": (
        50,
        [(DECEMBER, "P", -50, -50), (OCTOBER, "I", 100, 100)],
    ),
    "the balance exceeds all documents": (500, [(DECEMBER, "I2", 100, 100)]),
    "a settled account has no items": (
        0,
        [(DECEMBER, "P", -50, None), (OCTOBER, "I", 50, None)],
    ),
    "a credit balance has no items": (
        -10,
        [(DECEMBER, "P", -90, None), (OCTOBER, "I", 50, None)],
    ),
    "a null amount drops out": (
        90,
        [(DECEMBER, "I2", None, None), (NOVEMBER, "I1", 100, 90)],
    ),
    "numbers sort as text": (50, [(DECEMBER, "R9", 40, 40), (DECEMBER, "R10", 60, 10)]),
    "an undated document is the oldest": (
        70,
        [("2025-01-01", "I1", 50, 50), (None, "I2", 30, 20)],
    ),
    "an amount of zero stays": (10, [(DECEMBER, "I1", 0, 0), (NOVEMBER, "I0", 25, 10)]),
    "a future document counts": (
        10,
        [("2031-01-01", "I2", 10, 10), (DECEMBER, "I1", 10, None)],
    ),
}


@pytest.fixture(scope="module", params=[report.open_items, streaming.stream_open_items])
def items_by_case(request, spark, tmp_path_factory):
    """Return the open items for all cases, from either the batch or the streaming job.

    The batch job scans all documents, while the streaming job prunes days known to be closed.
    """
    tables = {
        "account_master": [account(case) for case in CASES],
        "general_ledger": [
            posting(case, balance) for case, (balance, _) in CASES.items()
        ],
        "account_transactions": [
            document(case, amount, transaction_date, reference)
            for case, (_, documents) in CASES.items()
            for transaction_date, reference, amount, _ in documents
        ],
    }
    items_df = request.param(
        spark, write_books(tmp_path_factory.mktemp("cases"), tables)
    )
    return collect_rows(
        items_df, "customer_code", "reference_number", "remaining_invoice_balance"
    )


@pytest.mark.parametrize("case", CASES)
def test_open_amounts(items_by_case, case):
    expected = [
        (case, ref, remaining)
        for _, ref, _, remaining in CASES[case][1]
        if remaining is not None
    ]
    assert [item for item in items_by_case if item[0] == case] == sorted(expected)


@pytest.fixture
def mutual_books(make_books):
    """Relate vendors V and W to customers A and B, with an unrelated customer sharing W's ID."""
    return make_books(
        account_master=[
            *map(account, ["A", "B", "W", ""]),
            account("V", 1),
            account("W", 1),
        ],
        account_relations=[
            relation(vendor, customer) for vendor in "VVW" for customer in "AB"
        ],
        general_ledger=[
            posting("A", 100),
            posting("B", 20),
            posting("W", 7),
            posting("", 5),
            posting("V", None, 30, type_code=1),
        ],
        account_transactions=[
            document("A", 500, OCTOBER, "own"),
            document("", 5, OCTOBER, "nameless"),
            document("V", 10, NOVEMBER, "of V", type_code=1),
            document("W", 40, DECEMBER, "of W", type_code=1),
        ],
    )


ITEM_COLUMNS = (
    "customer_code",
    "reference_number",
    "total_balance",
    "remaining_invoice_balance",
)


def test_vendor_documents_look_up_balance_by_vendor_id(spark, mutual_books):
    assert collect_rows(report.open_items(spark, mutual_books), *ITEM_COLUMNS) == [
        ("A", "of W", 7, 7),
        ("A", "own", 70, 30),
        ("B", "of W", 7, 7),
    ]


def test_vendor_documents_can_use_related_customer_balance(spark, mutual_books):
    expected = [("A", "of V", 70, 10), ("A", "of W", 70, 40), ("A", "own", 70, 20)]
    assert (
        collect_rows(
            report.open_items_customer_balance(spark, mutual_books), *ITEM_COLUMNS
        )
        == expected
    )
    report_df = report.aging_report(spark, mutual_books, balance_of="customer_code")
    assert collect_rows(report_df, *ITEM_COLUMNS) == expected


def test_related_customer_contributes_documents_but_not_ledger_balance(
    spark, make_books
):
    books = make_books(
        account_master=[account("A"), account("X"), account("X", 1)],
        account_relations=[relation("X", "A", type_code=3)],
        general_ledger=[posting("A", 15), posting("X", 100)],
        account_transactions=[
            document("X", 10, DECEMBER, "of X"),
            document("A", 50, OCTOBER, "own"),
        ],
    )
    assert collect_rows(report.open_items(spark, books), *ITEM_COLUMNS) == [
        ("A", "of X", 100, 10),
        ("A", "own", 15, 5),
        ("X", "of X", 100, 10),
    ]


def test_open_items_as_of_date_ignore_later_documents_and_payments(spark, make_books):
    books = make_books(
        account_master=[account("A")],
        general_ledger=[posting("A", 170, 100)],
        account_transactions=[
            document("A", 100, OCTOBER, "old"),
            document("A", 70, DECEMBER, "new"),
        ],
        payments=[payment("A", 40, NOVEMBER), payment("A", 60, "2025-11-11")],
    )
    items_df = report.open_items_as_of(spark, books, balance_date="20251110")
    assert collect_rows(items_df, *ITEM_COLUMNS) == [("A", "old", 60, 60)]


def test_open_items_as_of_max_date_match_current_open_items(spark, awkward_books):
    items_df = report.open_items_as_of(spark, awkward_books, balance_date="99991231")
    assert_matches_sql(items_df, "open_items", awkward_books)


def test_balance_is_allocated_to_positive_invoices_newest_first(spark, make_books):
    rng = Random(2)
    balances = {f"C{i}": rng.randint(1, 400) for i in range(60)}
    amounts = {
        code: [rng.randint(1, 90) for _ in range(rng.randint(1, 9))]
        for code in balances
    }
    books = make_books(
        account_master=map(account, balances),
        general_ledger=[posting(code, balance) for code, balance in balances.items()],
        account_transactions=[
            document(code, amount, f"2025-01-{28 - age}")
            for code in balances
            for age, amount in enumerate(amounts[code])
        ],
    )
    open_amounts = defaultdict(list)
    columns = ("customer_code", "transaction_date", "remaining_invoice_balance")
    for code, transaction_date, remaining in reversed(
        collect_rows(report.open_items(spark, books), *columns)
    ):
        assert transaction_date.day == 28 - len(open_amounts[code])
        open_amounts[code].append(remaining)
    for code, balance in balances.items():
        *fully_open, oldest_amount = open_amounts[code]
        assert sum(open_amounts[code]) == min(balance, sum(amounts[code]))
        assert fully_open == amounts[code][: len(fully_open)]
        assert 0 < oldest_amount <= amounts[code][len(fully_open)]
