"""Tests for FIFO settlement and amount-based payment matching."""

from collections import Counter, defaultdict, deque
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import udf

from duebook import Books
from duebook.plans import settlement
from duebook.session import TASK_ROWS_SETTING
from tests.builders import document, payment, read_tables
from tests.compare import collect_rows


def customer_rows(books, table, date_column):
    rows = read_tables(books, table)[table]
    customer_records = [row for row in rows if row["account_type_code"] == 3]
    return [
        row
        for row in customer_records
        if row["account_id"] is not None and row[date_column]
    ]


def test_allocation_matches_reference_fifo_queue(spark, awkward_books):
    debts = defaultdict(list)
    credits = defaultdict(list)
    for row in customer_rows(awkward_books, "account_transactions", "transaction_date"):
        key = row["transaction_id"]
        doc_date = row["transaction_date"]
        reference = row["reference_number"]
        amount = row["current_balance"] or 0
        if amount > 0:
            debts[row["account_id"]].append(
                [doc_date, reference is not None, reference, key, amount]
            )
        elif amount < 0:
            credits[row["account_id"]].append((doc_date, "document", key, -amount))
    for row in customer_rows(awkward_books, "payments", "payment_date"):
        credit = (row["payment_date"], "payment", row["payment_id"], row["amount"] or 0)
        credits[row["account_id"]].append(credit)

    expected = []
    for account_id, account_credits in credits.items():
        queue = deque(sorted(debts[account_id]))
        for _, kind, credit_id, remaining in sorted(account_credits):
            while remaining > 0 and queue:
                *_, transaction_id, outstanding = queue[0]
                allocated = min(remaining, outstanding)
                expected.append((transaction_id, kind, credit_id, allocated))
                remaining, queue[0][-1] = remaining - allocated, outstanding - allocated
                if allocated == outstanding:
                    queue.popleft()

    allocation_df = settlement.fifo_payment_allocation(spark, awkward_books)
    columns = ("transaction_id", "credit_kind", "credit_id", "allocated_amount")
    assert collect_rows(allocation_df, *columns) == sorted(expected)


def test_prepaid_invoice_closes_on_invoice_date(spark, make_books):
    books = make_books(
        account_transactions=[
            document("A", 100, f"2025-0{month}-01", payment_due_date="2025-04-01")
            for month in (2, 3, 4, 5)
        ],
        payments=[payment("A", 150, "2025-01-15"), payment("A", 80, "2025-04-11")],
    )
    debts = collect_rows(settlement.invoice_settlement(spark, books))
    assert [debt[2:] for debt in debts] == [
        (100, 0, "closed", date(2025, 2, 1), -59),
        (100, 0, "closed", date(2025, 4, 11), 10),
        (30, 70, "partial", None, None),
        (0, 100, "open", None, None),
    ]


def test_each_matching_rule(spark, make_books):
    amounts = {1: "900.01", 2: "20.02", 3: "30.03", 4: "-5.50", 5: "70.07", 6: "11.11"}
    books = make_books(
        account_transactions=[
            document("A", amount, f"2025-01-0{i}", transaction_id=i)
            for i, amount in amounts.items()
        ],
        payments=[
            payment("A", "44.55", "2025-02-01", payment_id=1),
            payment("A", "50.00", "2025-02-02", payment_id=2),
            payment("A", "20.07", "2025-02-03", payment_id=3),
            payment("A", "11.11", "2025-02-04", payment_id=4),
            payment("A", "1000.00", "2025-02-05", payment_id=5),
        ],
    )
    matches_df = settlement.match_payments_by_amount(spark, books)
    assert collect_rows(
        matches_df, "payment_id", "transaction_id", "matched_amount", "rule"
    ) == [
        (1, 2, Decimal("14.52"), "same_total"),
        (1, 3, Decimal("30.03"), "same_total"),
        (2, 5, Decimal("50.00"), "same_total"),
        (3, 5, Decimal("20.07"), "same_total"),
        (4, 6, Decimal("11.11"), "same_amount"),
        (5, 1, Decimal("900.01"), "earliest_due"),
        (5, None, Decimal("99.99"), "unapplied"),
    ]


def test_amount_matching_is_more_accurate_than_fifo(spark, make_books):
    rng, documents, payments, expected = Random(4), [], [], set()
    for customer in map(str, range(30)):
        for week in range(20):
            doc_date = date(2025, 1, 1) + timedelta(weeks=week)
            count = rng.randint(1, 4)
            amounts = [Decimal(rng.randint(1_000, 900_000)) / 100 for _ in range(count)]
            invoices = [document(customer, amount, doc_date) for amount in amounts]
            documents += invoices
            if rng.random() < 0.85:
                payment_date = doc_date + timedelta(rng.randint(0, 60))
                payments.append(payment(customer, sum(amounts), payment_date))
                expected |= {
                    (payments[-1]["payment_id"], doc["transaction_id"])
                    for doc in invoices
                }
    books = make_books(account_transactions=documents, payments=payments)

    def jaccard_similarity(pairs):
        return len(expected & set(pairs)) / len(expected | set(pairs))

    matches_df = settlement.match_payments_by_amount(spark, books)
    fifo_df = settlement.fifo_payment_allocation(spark, books)
    assert (
        jaccard_similarity(collect_rows(matches_df, "payment_id", "transaction_id"))
        > 0.97
    )
    assert (
        jaccard_similarity(collect_rows(fifo_df, "credit_id", "transaction_id")) < 0.3
    )


def test_matching_preserves_payment_totals_without_overallocating(
    spark, awkward_books, tiny_tasks
):
    matches_df = settlement.match_payments_by_amount(spark, awkward_books)
    payment_totals = Counter()
    document_totals = Counter()
    for payment_id, transaction_id, amount in collect_rows(
        matches_df, "payment_id", "transaction_id", "matched_amount"
    ):
        assert amount > 0
        payment_totals[payment_id] += amount
        document_totals[transaction_id] += amount
    payments = customer_rows(awkward_books, "payments", "payment_date")
    amounts = {row["payment_id"]: row["amount"] or 0 for row in payments}
    assert payment_totals == {
        key: amount for key, amount in amounts.items() if amount > 0
    }
    for row in customer_rows(awkward_books, "account_transactions", "transaction_date"):
        assert document_totals[row["transaction_id"]] <= max(
            row["current_balance"] or 0, 0
        )


def payment_scenarios():
    """Map each customer to a list of (invoice day, invoice amounts, [(payment day, amount)])."""
    rng = Random(7)
    amounts = [Decimal(rng.randint(1_000, 900_000)) / 100 for _ in range(40)]
    monthly_offsets = range(0, 90, 30)
    return {
        "run of 7": [(0, amounts[:7], [(20, sum(amounts[:7]))])],
        "run of 40": [(0, amounts, [(50, sum(amounts))])],
        "three parts": [
            (0, ["400.10", "200.50"], [(9, "100.10"), (19, "200.20"), (29, "300.30")])
        ],
        "repeated total": [
            (day, ["10.15", "20.20"], [(day + 9, "30.35")]) for day in monthly_offsets
        ],
        "recurring amount": [(-700, ["50.55"], [])]
        + [(day, ["50.55"], [(day + 9, "50.55")]) for day in monthly_offsets],
        "400 days late": [
            (0, ["77.77"], [(400, "77.77")]),
            (1, ["1.23", "4.56"], [(401, "5.79")]),
        ],
        "in advance": [(60, ["88.88"], [(0, "88.88")])],
        "skipped invoice": [
            (0, ["11.11", "22.22"], [(20, "33.33")]),
            (1, ["9000.01"], []),
        ],
        "one of 40 disputed": [
            (0, amounts, [(90, sum(amounts))]),
            (33, ["512.34"], []),
        ],
        "several skipped": [
            (0, amounts[:4], [(30, sum(amounts[:4]))]),
            (1, amounts[4:7], []),
        ],
    }


@pytest.mark.parametrize("task_rows", [100_000, 12])
def test_all_scenarios_match_despite_old_unpaid_invoice(
    spark, make_books, configure, task_rows
):
    def to_date(day):
        return date(2024, 1, 1) + timedelta(day)

    documents, payments, expected = [], [], set()
    for customer, invoice_groups in payment_scenarios().items():
        documents.append(document(customer, "999999.99", to_date(-800)))
        for day, amounts, installments in invoice_groups:
            invoices = [
                document(customer, amount, to_date(day + 2 * i))
                for i, amount in enumerate(amounts)
            ]
            receipts = [
                payment(customer, amount, to_date(offset))
                for offset, amount in installments
            ]
            expected |= {
                (p["payment_id"], d["transaction_id"])
                for p in receipts
                for d in invoices
            }
            documents = documents + invoices
            payments = payments + receipts

    configure(TASK_ROWS_SETTING, task_rows)
    books = make_books(account_transactions=documents, payments=payments)
    matches = settlement.match_payments_by_amount(spark, books).collect()
    assert not [
        row for row in matches if (row.payment_id, row.transaction_id) not in expected
    ]
    assert {row.transaction_id for row in matches} == {
        invoice_id for _, invoice_id in expected
    }
    assert "earliest_due" not in {row.rule for row in matches}


def test_matches_total_across_page_boundary(spark, make_books):
    amounts = ["900.01", "800.02", "700.04", "20.08", "30.16"]
    books = make_books(
        account_transactions=[
            document("A", amount, f"2025-01-0{i}", transaction_id=i)
            for i, amount in enumerate(amounts, 1)
        ],
        payments=[payment("A", "50.24", "2025-02-01")],
    )
    matches_df = settlement.match_payments_by_amount(spark, books, page_entries=4)
    assert collect_rows(matches_df, "transaction_id", "rule") == [
        (4, "same_total"),
        (5, "same_total"),
    ]


def test_matches_invoice_runs_regardless_of_distance_or_length(spark, make_books):
    def make_invoices(customer, count, doc_date):
        return [document(customer, 70_000 + i, doc_date) for i in range(count)]

    unpaid = [
        document(customer, "999999.99", "2024-01-01") for customer in ("far", "long")
    ]
    distant_pair = [
        document("far", amount, "2025-01-01") for amount in ("20.08", "30.16")
    ]
    filler = make_invoices("far", 4_200, "2025-01-15")
    long_run = make_invoices("long", 4_200, "2025-01-15")
    payments = [
        payment("far", "50.24", "2025-02-01", payment_id=1),
        payment("long", sum(range(70_000, 74_200)), "2025-02-01", payment_id=2),
    ]
    books = make_books(
        account_transactions=unpaid + distant_pair + filler + long_run,
        payments=payments,
    )
    matches_df = settlement.match_payments_by_amount(spark, books)
    assert set(collect_rows(matches_df, "payment_id", "transaction_id", "rule")) == {
        (payment_id, invoice["transaction_id"], "same_total")
        for payment_id, invoices in ((1, distant_pair), (2, long_run))
        for invoice in invoices
    }


def test_distant_runs_match_one_payment_each_and_can_be_nested(spark, make_books):
    amounts = ["10.15", "20.20", "7000", "1.01", "10.15", "20.20", "-0.50", "2.02"] + [
        "7000"
    ] * 12
    books = make_books(
        account_transactions=[
            document("A", amount, date(2025, 1, i), transaction_id=i)
            for i, amount in enumerate(amounts, 1)
        ],
        payments=[
            payment("A", amount, date(2025, 3, i), payment_id=i)
            for i, amount in enumerate(["2.53", "30.35", "30.35", "30.35"], 1)
        ],
    )
    matches_df = settlement.match_payments_by_amount(spark, books, page_entries=4)
    assert collect_rows(matches_df, "payment_id", "transaction_id", "rule") == [
        *(
            (*pair, "same_total")
            for pair in [(1, 4), (1, 8), (2, 5), (2, 6), (3, 1), (3, 2)]
        ),
        (4, 3, "earliest_due"),
    ]


@pytest.mark.parametrize("paging", [{}, {"page_entries": 104}])
def test_matches_installments_among_many_small_invoices(spark, make_books, paging):
    def make_invoices(customer, count, target_index):
        amounts = ["40.37" if i == target_index else "40.00" for i in range(count)]
        dates = (date(2025, 1, 1) + timedelta(i + 9 * (i > 99)) for i in range(count))
        return [
            document(customer, amount, doc_date)
            for amount, doc_date in zip(amounts, dates)
        ]

    near = make_invoices("near", 110, target_index=95)
    far = make_invoices("far", 110, target_index=3)
    installments = [("15.11", "2025-04-11"), ("25.26", "2025-04-12")]
    books = make_books(
        account_transactions=near + far,
        payments=[
            payment(customer, *args)
            for customer in ("near", "far")
            for args in installments
        ],
    )
    matches_df = settlement.match_payments_by_amount(spark, books, **paging)
    assert Counter(collect_rows(matches_df, "transaction_id", "rule")) == {
        (near[95]["transaction_id"], "same_total"): 2,
        (far[3]["transaction_id"], "possible_total"): 2,
    }


def test_interest_accrues_from_later_of_due_and_document_date(spark, make_books):
    def make_debt(account_id, amount, doc_date, due_date):
        return document(account_id, amount, doc_date, payment_due_date=due_date)

    books = make_books(
        account_transactions=[
            make_debt("A", 50, "2025-10-01", None),
            make_debt("A", 3650, "2025-11-01", "2025-12-01"),
            make_debt("A", 365, "2025-12-22", "1900-01-01"),
            make_debt("on time", 100, "2025-11-01", "2025-12-01"),
            make_debt("due today", 100, "2025-11-01", "2026-01-01"),
            make_debt("just under half a cent", "15.20", "2025-11-01", "2025-12-31"),
            make_debt("just over half a cent", "15.21", "2025-11-01", "2025-12-31"),
        ],
        payments=[
            payment("A", 780, "2025-12-11"),
            payment("A", 5000, "2026-01-02"),
            payment("on time", 100, "2025-12-01"),
        ],
    )
    # A: 730 for 10 days, 2920 for 31 days and 365 for 10 days, at 12% a year.
    assert collect_rows(settlement.late_payment_interest(spark, books)) == [
        ("A", 2, 730, 3285, Decimal("33.36")),
        ("just over half a cent", 1, 0, Decimal("15.21"), Decimal("0.01")),
        ("just under half a cent", 1, 0, Decimal("15.20"), 0),
    ]


@pytest.mark.parametrize("task_rows", [200_000, 12])
def test_interest_evaluates_each_debt_once(spark, make_books, configure, task_rows):
    configure(TASK_ROWS_SETTING, task_rows)
    folder = make_books(
        account_transactions=[
            document("A", 365, "2025-12-01", payment_due_date="2025-12-22")
            for _ in range(30)
        ],
        payments=[payment("A", 3650, "2025-12-27")],
    )
    books = Books.from_folder(spark, folder)
    read_count = spark.sparkContext.accumulator(0)

    @udf
    def count_reads(value):
        read_count.add(1)
        return value

    documents_df = books.documents.withColumn(
        "reference_number", count_reads("reference_number")
    )
    books = books.replacing({"account_transactions": documents_df})
    assert collect_rows(settlement.late_payment_interest(spark, books)) == [
        ("A", 30, 3650, 7300, 30)
    ]
    assert read_count.value == 30


@pytest.mark.parametrize("task_rows", [200_000, 2])
def test_interest_handles_null_and_duplicate_ids(
    spark, make_books, configure, task_rows
):
    def make_debt(account_id, transaction_id, doc_date="2025-12-01"):
        columns = {"transaction_id": transaction_id, "payment_due_date": "2025-12-22"}
        return document(account_id, 365, doc_date, None, **columns)

    configure(TASK_ROWS_SETTING, task_rows)
    books = make_books(
        account_transactions=[
            *[make_debt("repeated", 1)] * 2,
            make_debt("without id", None),
            make_debt("undated", 2, None),
            make_debt(None, 3),
        ],
        payments=[
            payment("repeated", 500, "2025-12-27"),
            payment("without id", None, None),
        ],
    )
    assert collect_rows(settlement.late_payment_interest(spark, books)) == [
        ("repeated", 1, 135, 460, Decimal("1.73")),
        ("without id", 0, 0, 365, Decimal("1.20")),
    ]
