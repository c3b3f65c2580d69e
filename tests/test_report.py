"""Tests for the aging report's descriptive columns, parameters and query plan."""

import re
from datetime import date

import pytest

from duebook.plans import report
from tests.builders import account, code, document, posting, relation
from tests.compare import assert_matches_sql, collect_rows

# Each case is (source, header ID, debit reason, line description, expected description).
DESCRIPTION_CASES = [
    ("Invoi", 1, "DR1", "x", "Satış - Mal - x"),
    ("Invoi", 1, "", "x", "Satış - x"),
    ("Invoi", 1, None, "", "Satış - "),
    ("Bank", 1, "DR1", "x", "Mal - x"),
    ("Bank", 1, "DR1", "", "Mal"),
    ("Invoi", 1, "DR1", None, None),
    (None, 1, "DR1", "x", " - Mal - x"),
    ("Invoi", 99, "DR9", "x", " -  - x"),
    ("Invoi", None, "", " ", " -  "),
]


@pytest.fixture
def books(make_books):
    """Create books with a minimal customer and a fully populated vendor with the same ID."""
    return make_books(
        account_master=[
            account("A"),
            account("A", 1, payment_term=45, customer_type_code=7),
        ],
        account_relations=[relation("A", "A")],
        general_ledger=[posting("A", 100)],
        account_transactions=[
            document("A", 10, number="own", payment_due_date="2025-12-20"),
            document("A", 10, number="vendor's", type_code=1),
        ],
        account_descriptions=[
            *[account("A", 1, lang_code="TR", account_name="Satıcı")] * 2,
            account("A", lang_code="EN", account_name="Buyer"),
        ],
        account_profiles=[
            account("A", 1, address_link_id=1, attribute01="x", average_day_debit=9)
        ],
        account_addresses=[{"address_link_id": 1, "city_code": "CT1"}] * 2,
        code_definitions=[code("customer_type", "7", "Bayi")],
    )


def test_description_concatenates_process_reason_and_line(spark, make_books):
    columns = (
        "application_code",
        "application_id",
        "debit_reason_code",
        "line_description",
    )
    books = make_books(
        account_transactions=[
            document("A", 1, transaction_id=i, **dict(zip(columns, case)))
            for i, case in enumerate(DESCRIPTION_CASES)
        ],
        invoice_headers=[
            {
                "invoice_header_id": i,
                "process_code": "P",
                "process_description": "a note",
            }
            for i in range(len(DESCRIPTION_CASES))
        ],
        code_definitions=[
            code("process", "P", "Satış"),
            code("debit_reason", "DR1", "Mal"),
        ],
    )
    actual = collect_rows(
        report.document_description(spark, books), "transaction_id", "description"
    )
    assert actual == [(i, case[-1]) for i, case in enumerate(DESCRIPTION_CASES)]


def test_descriptions_shuffle_only_documents_referencing_a_header(
    spark, make_books, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    books = make_books(account_transactions=[document("A", 1)])
    report.document_description(spark, books).explain("formatted")
    plan = capsys.readouterr().out
    exchange_pattern = (
        r"Exchange\nInput (.*)\nArguments: hashpartitioning\(.*application_id"
    )
    (shuffled_columns,) = re.findall(exchange_pattern, plan)
    assert "application_code" not in shuffled_columns
    assert "EqualTo(application_code,Invoi), IsNotNull(application_id)" in plan


def test_descriptions_keep_documents_with_null_or_duplicate_ids(spark, make_books):
    def make_row(transaction_id, source, header_id, line="x"):
        columns = {
            "application_code": source,
            "application_id": header_id,
            "line_description": line,
        }
        return document(
            "A", 1, transaction_id=transaction_id, debit_reason_code="", **columns
        )

    books = make_books(
        account_transactions=[
            *[make_row(1, "Invoi", 1), make_row(2, "Bank", 2)] * 2,
            make_row(3, "Invoi", 2, None),
            make_row(None, "Invoi", None),
            make_row(None, None, 1, "y"),
        ],
        invoice_headers=[
            {"invoice_header_id": header_id, "process_code": "P"}
            for header_id in (1, 2, 2, None)
        ],
        code_definitions=[
            code("process", "P", "Satış"),
            code("source", "Invoi", "Fatura"),
        ],
    )
    assert collect_rows(report.document_description(spark, books)) == [
        *[(1, "Satış - x", "Fatura")] * 2,
        *[(2, " - x", "")] * 2,
        *[(3, None, "Fatura")] * 2,
        (None, " - x", "Fatura"),
        (None, " - y", ""),
    ]


def test_vendor_document_uses_vendor_details_and_missing_values_get_defaults(
    spark, books
):
    details = collect_rows(
        report.aging_report(spark, books),
        "reference_number",
        "customer_description",
        "payment_term",
        "customer_type_description",
        "city_code",
        "at_att01",
        "average_day_debit",
        "average_due_date_debit",
        "days_overdue",
    )
    assert details == [
        ("own", "", None, "", "", None, 0, date(1900, 1, 1), -12),
        ("vendor's", "Satıcı", 45, "Bayi", "CT1", "x", 9, date(1900, 1, 1), None),
    ]


def test_balance_date_and_language_change_values_but_not_row_count(spark, books):
    report_df = report.aging_report(
        spark, books, balance_date="20251120", language="EN"
    )
    assert collect_rows(report_df, "customer_description", "days_overdue") == [
        ("", None),
        ("Buyer", 30),
    ]


@pytest.mark.parametrize("text", ["2026-01-01", "20260230", "2026011", ""])
def test_rejects_malformed_balance_date(spark, books, text):
    with pytest.raises(ValueError):
        report.aging_report(spark, books, balance_date=text)


def test_selects_latest_known_salesperson(spark, make_books):
    assignments = {
        "future": [("S1", "2020-01-01"), ("S2", "2040-01-01")],
        "tied": [("S2", "2020-01-01"), ("S1", "2020-01-01")],
        "undated": [("S1", None), ("S2", "0001-01-01")],
        "unknown": [("S1", None), ("S9", "2020-01-01")],
        "without": [("S9", "2020-01-01")],
    }
    books = make_books(
        salesperson_assignments=[
            account(account_id, representative_id=salesperson, start_date=start_date)
            for account_id, history in assignments.items()
            for salesperson, start_date in history
        ],
        code_definitions=[
            code("salesperson", salesperson, None, None) for salesperson in ("S1", "S2")
        ],
    )
    actual = collect_rows(
        report.current_salesperson(spark, books), "account_id", "salesperson_code"
    )
    assert actual == [
        ("future", "S2"),
        ("tied", "S1"),
        ("undated", "S2"),
        ("unknown", "S1"),
    ]


def test_report_does_not_depend_on_session_settings(spark, awkward_books, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.ansi.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.session.timeZone", "Pacific/Kiritimati")
    configure("spark.sql.shuffle.partitions", 3)
    assert_matches_sql(
        report.aging_report(spark, awkward_books), "aging_report", awkward_books
    )


def test_open_items_scans_documents_once_with_column_pruning(
    spark, sample_books, capsys
):
    report.open_items(spark, sample_books).explain("formatted")
    plan = capsys.readouterr().out
    (read_schema,) = re.findall(r"ReadSchema: struct<transaction_id.*", plan)
    assert "line_description" not in read_schema
    assert "EqualTo(account_type_code,3)" in plan
    assert len(re.findall(r"^\(\d+\) Window$", plan, re.MULTILINE)) == 1
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)
