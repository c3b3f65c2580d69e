"""Boundary tests for each audit rule."""

import math
from datetime import date
from decimal import Decimal

import pytest

from duebook.plans import audit, quality
from tests.builders import account, code, document, payment
from tests.compare import collect_rows


@pytest.fixture
def findings(spark, make_books):
    """Return a function that runs a job on documents (assigned IDs from 1) and any other tables."""

    def run_job(job, documents, *columns, **tables):
        transactions = [
            {**row, "transaction_id": row_id} for row_id, row in enumerate(documents, 1)
        ]
        return collect_rows(
            job(spark, make_books(account_transactions=transactions, **tables)),
            *columns,
        )

    return run_job


def test_flags_postings_backdated_over_30_days_within_company(findings):
    posting_dates = ["2025-03-01", "2025-01-30", "2025-01-29", None]
    documents = [document("A", 1, posting_date) for posting_date in posting_dates]
    documents.append(document("A", 1, "2024-01-01", company_code=""))
    assert findings(
        audit.backdated_postings, documents, "transaction_id", "days_back"
    ) == [(3, 31)]


def test_duplicate_postings_match_null_to_null_but_not_to_empty_string(findings):
    documents = [
        document("A", 1, ref_number=reference) for reference in (None, "", None, None)
    ]
    columns = "transaction_id", "original_id", "copy_count"
    assert findings(audit.double_posted_documents, documents, *columns) == [
        (3, 1, 3),
        (4, 1, 3),
    ]


def test_outlier_requires_eight_invoices_and_over_ten_deviations(findings):
    amounts = [99, 99, 100, 100, 101, 101, 110, "110.01"]
    documents = [document("eight", amount) for amount in amounts]
    documents += [document("seven", amount) for amount in [*amounts[:6], 9_000]]
    assert findings(audit.invoice_amount_outliers, documents) == [
        (8, "eight", Decimal("110.01"), 100, 1)
    ]


def test_reports_each_invoice_header_mismatch_type(findings):
    documents = [
        document("A", 1, None, application_id=header_id)
        for header_id in (None, 9, 1, 2)
    ]
    documents.append(document("A", 1, application_id=3, application_code="invoi"))
    headers = [
        {"invoice_header_id": 1, "invoice_date": "2025-01-01"},
        {"invoice_header_id": 2},
        {"invoice_header_id": 3},
    ]
    columns = "transaction_id", "invoice_header_id", "issue"
    actual = findings(
        audit.invoice_header_mismatches, documents, *columns, invoice_headers=headers
    )
    assert actual == [
        (1, None, "no_link"),
        (2, 9, "no_header"),
        (3, 1, "date_differs"),
        (None, 3, "no_document"),
    ]


def test_finds_invoice_number_gaps_within_each_series(findings):
    numbers = [f"ABC2025{n:09}" for n in (2, 3, 3, 5, 9)] + [
        "abc2025000000004",
        "ABD2025000000007",
    ]
    assert findings(
        audit.invoice_number_gaps, [document("A", 1, number=n) for n in numbers]
    ) == [
        ("ABC2025", 4, 4, 1),
        ("ABC2025", 6, 8, 3),
    ]


def test_sampling_point_on_boundary_selects_earlier_document(findings):
    amounts = [125_000, "0.01", "249999.98", "250000.01", 1]
    documents = [document("A", None, amount_debit=amount) for amount in amounts]
    actual = findings(
        audit.monetary_unit_sample, documents, "transaction_id", "hit_count"
    )
    assert actual == [(1, 1), (4, 2)]


def test_flags_one_day_payment_term_deviation(findings):
    documents = [
        document(
            customer,
            10**offset,
            "2025-01-01",
            payment_due_date=date(2025, 1, 10 + offset),
        )
        for customer, offset in (("A", 0), ("A", 1), ("A", 2), ("exact", 1))
    ]
    accounts = [account(customer, payment_term=10) for customer in ("A", "exact")]
    assert findings(
        audit.payment_term_deviations, documents, account_master=accounts
    ) == [("A", 10, 3, 1, 1, 1, 100)]


def test_flags_duplicate_payments_within_three_days(findings):
    payments = [
        payment("A", 5, date(2025, 1, day), payment_id=day) for day in (1, 4, 7, 11)
    ]
    columns = "payment_id", "previous_payment_id", "days_apart"
    actual = findings(
        audit.suspected_duplicate_payments, [], *columns, payments=payments
    )
    assert actual == [(4, 1, 3), (7, 4, 3)]


def test_benford_analysis_ignores_signs_and_zeros_and_lists_unused_digits(findings):
    documents = [
        document("A", amount) for amount in ("-0.05", "19.99", 100, 1, 0, None)
    ]
    observed = [0.75, 0, 0, 0, 0.25, 0, 0, 0, 0]
    expected = [math.log10(1 + 1 / digit) for digit in range(1, 10)]
    mean_abs_deviation = sum(abs(o - e) for o, e in zip(observed, expected)) / 9
    chi_square = 4 * sum((o - e) ** 2 / e for o, e in zip(observed, expected))
    assert findings(audit.first_digit_deviations, documents) == [
        pytest.approx((None, digit, 4 * o, 4, o, e, mean_abs_deviation, chi_square))
        for digit, (o, e) in enumerate(zip(observed, expected), 1)
    ]


def test_reports_each_missing_translation_reason(findings):
    reasons = ["blank", "empty", "english", "unknown", "unknown", "", None]
    documents = [
        document(None, 1, application_code=None, debit_reason_code=r) for r in reasons
    ]
    translations = [("blank", " "), ("empty", ""), ("english", "text", "EN")]
    codes = [code("debit_reason", *translation) for translation in translations]
    assert findings(
        quality.missing_translations, documents, code_definitions=codes
    ) == [
        ("debit_reason", "empty", "no_text", 1),
        ("debit_reason", "english", "other_language", 1),
        ("debit_reason", "unknown", "undefined", 2),
    ]
