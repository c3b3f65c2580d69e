"""Tests for the period close report: as-of date, customer balances and code normalization."""

import pytest

from duebook.plans import report
from tests.builders import account, code, document, payment, posting, relation
from tests.compare import assert_matches_sql, collect_rows


def test_as_of_report_includes_balance_date_and_excludes_next_day(spark, make_books):
    days = ["2025-06-01", "2025-06-30", "2025-07-01", None]
    books = make_books(
        account_master=[account("A")],
        account_transactions=[
            document("A", 100, day, day, payment_due_date=day) for day in days
        ],
        payments=[payment("A", 30, "2025-06-30"), payment("A", 200, "2025-07-01")],
        general_ledger=[posting("A", 400, 230)],
    )
    result_df = report.aging_report_as_of(spark, books, balance_date="20250630")
    columns = (
        "reference_number",
        "days_overdue",
        "total_balance",
        "remaining_invoice_balance",
    )
    assert collect_rows(result_df, *columns) == [
        ("2025-06-01", -29, 270, 100),
        ("2025-06-30", 0, 270, 100),
        (None, None, 270, 70),
    ]


@pytest.fixture
def careless_books(make_books):
    """Build books whose codes vary in case and trailing whitespace.

    Across all spellings, customer AB owes 300 - 70 - 50 + 20 = 200 on the balance date.
    """
    return make_books(
        account_master=[
            account("AB", payment_term=30),
            account("ab", payment_term=1),
            account("v ", 1, payment_term=10),
        ],
        account_relations=[relation("V", "ab"), relation("v", "AB ")],
        account_descriptions=[
            account("Ab", lang_code="tr", account_name="Customer"),
            account("ab", lang_code="TR", account_name="Loser"),
            account("V", 1, lang_code="TR ", account_name="Vendor"),
        ],
        salesperson_assignments=[account("aB", representative_id="s1 ")],
        code_definitions=[
            code("salesperson", "s1", "Seller", None),
            code("source", "INVOI", "Invoice", "tr"),
            code("process", "P", "Sale"),
            code("process", "p", "Loser"),
            code("debit_reason", "R", "English wins the key", "EN"),
            code("debit_reason", "r", "Loser"),
        ],
        invoice_headers=[{"invoice_header_id": 1, "process_code": "p "}],
        account_transactions=[
            document("ab", 50, "2026-01-02", "later"),
            document(
                "AB",
                100,
                "2025-12-01",
                "a1",
                debit_reason_code="r",
                line_description="x",
            ),
            document(
                "ab ",
                100,
                "2025-12-01",
                "B1 ",
                application_code="invoi",
                application_id=1,
                debit_reason_code=" ",
                line_description="  ",
            ),
            document("v", 40, "2025-12-20", "v1", 1, application_code="Other"),
        ],
        payments=[payment("Ab", 20, "2026-01-03")],
        general_ledger=[posting("ab", 300), posting("v", None, 70, type_code=1)],
    )


def test_period_close_reconciles_with_ledger_as_of_balance_date(spark, careless_books):
    result_df = report.period_close_report(spark, careless_books)
    assert result_df.columns == report.aging_report(spark, careless_books).columns
    columns = """reference_number customer_code total_balance remaining_invoice_balance
        customer_description payment_term salesperson_code application_code application_description
        description"""
    assert collect_rows(result_df, *columns.split()) == [
        ("B1 ", "AB", 200, 100, "Customer", 30, "S1", "invoi", "Invoice", "Sale  "),
        ("a1", "AB", 200, 60, "Customer", 30, "S1", "Invoi", "Invoice", " -  - x"),
        ("v1", "AB", 200, 40, "Vendor", 10, "", "Other", "", ""),
    ]


def test_period_close_matches_aging_report_when_rules_are_disabled(
    spark, awkward_books
):
    rules = dict.fromkeys(["fold_codes", "as_of", "customer_balance"], False)
    result_df = report.period_close_report(spark, awkward_books, **rules)
    assert_matches_sql(result_df, "aging_report", awkward_books)
