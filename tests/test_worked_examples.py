"""Small datasets with hand-calculated results that cover each rule's boundary conditions."""

from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from tests.builders import (
    account,
    change,
    code,
    document,
    payment,
    posting,
    relation,
    write_books,
)
from tests.compare import sorted_rows


class WorkedExample:
    """Base class for tests that compare job output with hand-calculated results.

    ``TABLES`` holds the input rows for each table. ``EXPECTED`` maps each job name to the
    space-separated columns to compare (empty for all columns) and the expected rows.
    """

    TABLES: dict[str, list]
    EXPECTED: dict[str, tuple[str, list[tuple]]]

    @pytest.fixture(scope="class")
    @classmethod
    def books(cls, tmp_path_factory):
        return write_books(tmp_path_factory.mktemp("worked"), cls.TABLES)

    def test_job_returns_expected_rows(self, job_results, name):
        columns, expected = self.EXPECTED[name]
        result = job_results[name].result()
        assert (
            sorted_rows(result.select(columns.split() or result.column_names))
            == expected
        )


def pytest_generate_tests(metafunc):
    metafunc.parametrize("name", metafunc.cls.EXPECTED)


class TestSharedVendorAndTies(WorkedExample):
    """Shared vendors, ID collisions and ties in document ordering.

    Vendor V is related to customers A and M and has the same ID as customer V. Customer T has
    two documents tied on date, and customer K's document matches its ledger balance exactly.
    """

    TABLES = {
        "account_master": [
            account("A", payment_term=30),
            account("V", 1, payment_term=10),
            *map(account, "KMTV"),
        ],
        "account_relations": [
            relation("V", "A"),
            relation("V", "A"),
            relation("V", "M"),
        ],
        "general_ledger": [
            *map(posting, "AKMTV", (300, 100, 10, 150, 20)),
            posting("V", None, 50, type_code=1),
        ],
        "payments": [payment("T", 5, None)],
        "account_transactions": [
            document(
                "A", 100, "2025-12-01", transaction_id=1, payment_due_date="2025-12-31"
            ),
            document("A", 100, "2025-11-01", transaction_id=2),
            document(
                "A", 100, "2025-10-01", transaction_id=3, payment_due_date="2025-10-02"
            ),
            document(
                "V",
                30,
                "2025-12-15",
                "",
                1,
                transaction_id=4,
                payment_due_date="2026-01-02",
            ),
            document("V", -200, "2025-09-01", "N", 1, transaction_id=5),
            document("T", 100, transaction_id=6),
            document("T", 100, transaction_id=7),
            document("a ", 40, "2025-12-20", transaction_id=8),
            document(
                "K",
                100,
                transaction_id=9,
                payment_due_date="2025-10-03",
                amount_debit=100,
            ),
        ],
    }
    EXPECTED = {
        "customer_documents": (
            "transaction_id days_overdue payment_term total_balance",
            [(1, -1, 30, 250), (2, None, 30, 250), (3, -91, 30, 250)]
            + [(6, None, None, 150), (7, None, None, 150), (9, -90, None, 100)],
        ),
        "related_vendor_documents": (
            "transaction_id customer_code days_overdue payment_term total_balance",
            [(4, "A", 1, 10, 20), (4, "M", 1, 10, 20)]
            + [(5, "A", None, 10, 20), (5, "M", None, 10, 20)],
        ),
        "running_balance": (
            "customer_code transaction_id running_balance",
            [("A", 1, 130), ("A", 2, 230), ("A", 3, 330), ("A", 4, 30), ("A", 5, 130)]
            + [
                ("K", 9, 100),
                ("M", 4, 30),
                ("M", 5, -170),
                ("T", 6, 200),
                ("T", 7, 200),
            ],
        ),
        "partially_closed_invoices": (
            "customer_code transaction_id remaining_invoice_balance closed_amount",
            [("A", 3, 20, 80), ("A", 4, 20, 10), ("M", 4, 20, 10)]
            + [("T", 6, 50, 50), ("T", 7, 50, 50)],
        ),
        "open_items_collated": (
            "customer_code transaction_id remaining_invoice_balance",
            [("A", 1, 100), ("A", 2, 80), ("A", 8, 40), ("K", 9, 100)]
            + [("M", 4, 20), ("T", 6, 50), ("T", 7, 50)],
        ),
        "ledger_reconciliation": (
            "",
            [
                ("A", 250, 4, 240, -10, "short"),
                ("K", 100, 1, 100, 0, "matched"),
                ("M", -40, 1, 20, 20, "over"),
                ("T", 150, 2, 100, -50, "short"),
                ("V", 20, 0, 0, -20, "short"),
            ],
        ),
        "balance_key_impact": ("", [("A", 0, 0, 1, 240, 250), ("M", 1, 0, 0, 20, 0)]),
        "tied_documents": ("", [("T", date(2025, 12, 10), "N", 2, 200, 2, 100)]),
        "vendor_open_items": (
            "",
            [(4, "V", 1, -30, 50, -30, -30), (5, "V", None, 200, 50, 170, 80)],
        ),
        "customer_vendor_netting": (
            "",
            [("A", 300, 1, -50, 250, 50), ("M", 10, 1, -50, -40, 10)],
        ),
        "ledger_books": (
            "customer_code account_type_code account_id",
            [("A", 1, "V"), ("A", 3, "A"), ("K", 3, "K"), ("M", 1, "V")]
            + [("M", 3, "M"), ("T", 3, "T"), ("V", 3, "V")],
        ),
        "receivables_concentration": (
            "rank_no customer_code cumulative_balance",
            [(1, "A", 250), (2, "T", 400), (3, "K", 500), (4, "V", 520)],
        ),
        "shared_vendor_overcount": ("", [("V", 2, 1, -50, -50)]),
        "subledger_differences": (
            "account_type_code account_id difference",
            [(1, "V", -50), (3, "A", 300), (3, "M", 10), (3, "T", 155), (3, "V", 20)],
        ),
        "related_account_groups": (
            "",
            [(1, "V", "A", 3, 2), (3, "A", "A", 3, 2), (3, "M", "A", 3, 2)],
        ),
        "group_credit_exposure": (
            "",
            [("A", 3, 3, 260), ("K", 3, 1, 100), ("T", 3, 1, 150), ("V", 3, 1, 20)],
        ),
        "distance_to_delinquent_customer": (
            "",
            [(1, "V", 1, "A"), (3, "A", 0, "A"), (3, "M", 2, "A")],
        ),
    }


class TestEdgesOfTheBuckets(WorkedExample):
    """One document on each side of every aging bucket boundary.

    Amounts are powers of two, so each total identifies the documents it includes.
    """

    TABLES = {
        "account_master": [account("A", sales_channel_code="C")],
        "account_profiles": [account("A", address_link_id=1)],
        "account_addresses": [
            {"address_link_id": 1, "country_code": "TR", "state_code": "S"}
        ]
        * 2,
        "general_ledger": [posting("A", 1023)],
        "account_transactions": [
            document(
                "A",
                2**i,
                "2025-12-31",
                str(i),
                payment_due_date=date(2026, 1, 1) - offset,
            )
            for i, offset in enumerate(map(timedelta, (0, 1, 30, 31, 60, 61, 90, 91)))
        ]
        + [
            document("A", 256, "2025-12-31", "8"),
            document(
                "A",
                512,
                "2025-12-31",
                "9",
                payment_due_date="2026-01-05",
                office_code="",
            ),
        ],
    }
    EXPECTED = {
        "aging_buckets_by_customer": (
            "",
            [("A", 513, 6, 24, 96, 128, 256, 1023, 10, date(2025, 10, 2))],
        ),
        "month_end_aging_history": (
            "",
            [("A", date(2025, 12, 31), 515, 12, 48, 192, 0, 256, 1023, 10)],
        ),
        "aging_by_office_and_channel": (
            "open_amount bucket office_code",
            [(1, "not_due", None)] * 2
            + [(6, "late_1_30", None)] * 4
            + [(24, "late_31_60", None)] * 4
            + [(96, "late_61_90", None)] * 4
            + [(128, "late_over_90", None)] * 4
            + [(256, "no_due_date", None)] * 4
            + [(512, "not_due", "")] * 2
            + [(513, "not_due", None)] * 2,
        ),
        "aging_by_region": (
            "",
            [
                (0, None, None, None, 10, 1, 1023, 254),
                (1, "TR", None, None, 10, 1, 1023, 254),
                (2, "TR", "S", None, 10, 1, 1023, 254),
                (3, "TR", "S", "", 10, 1, 1023, 254),
            ],
        ),
        "due_date_schedule": (
            "",
            [
                (None, date(2025, 12, 29), 9, 511, 511),
                (None, date(2026, 1, 5), 1, 512, 1023),
            ],
        ),
        "salesperson_collection_list": ("", [("", 1, "A", 254, 7, 254)]),
        "account_enrichment": (
            "customer_description average_day_debit average_due_date_debit city_code at_att01",
            [("", 0, date(1900, 1, 1), "", None)],
        ),
    }


class TestOneQuarterOfPaying(WorkedExample):
    """Invoices and payments over one quarter.

    Customer A settles its first invoice on the due date of its second. Customer B has only credits.
    """

    TABLES = {
        "account_master": [account("A")],
        "code_definitions": [
            code("salesperson", name, name, None) for name in ("S1", "S2")
        ],
        "salesperson_assignments": [
            account("A", representative_id="S1"),
            account("A", representative_id="S2", start_date="2025-11-20"),
        ],
        "account_transactions": [
            document("A", 100, "2025-10-15", payment_due_date="2025-10-31"),
            document("A", 50, "2025-11-20", payment_due_date="2025-12-01"),
            document("B", -30, "2025-12-31"),
        ],
        "payments": [
            payment("A", 60, "2025-11-30"),
            payment("A", 40, "2025-12-01"),
            payment("B", 20, "2026-01-01"),
        ],
    }
    EXPECTED = {
        "overdue_spells": (
            "",
            [
                ("A", date(2025, 11, 1), date(2025, 11, 30), 30, 1, False),
                ("A", date(2025, 12, 2), date(2026, 1, 1), 31, 1, True),
            ],
        ),
        "aging_roll_rates": (
            "",
            [
                (date(2025, 10, 31), "not_due", "late_1_30", 1, 100, 40, 0.4),
                (date(2025, 11, 30), "late_1_30", "settled", 1, 40, 0, 0.0),
                (date(2025, 11, 30), "not_due", "late_1_30", 1, 50, 50, 1.0),
                (date(2025, 12, 31), "late_1_30", "late_61_90", 1, 50, 50, 1.0),
            ],
        ),
        "collection_curve": (
            "billed_amount months_after collected_amount",
            [(50, month, 0) for month in range(13)]
            + [
                (100, 0, 0),
                (100, 1, 60),
                *((100, month, 100) for month in range(2, 13)),
            ],
        ),
        "customer_peak_exposure": (
            "",
            [
                (
                    "A",
                    150,
                    date(2025, 11, 20),
                    approx((3600 + 1500 + 90 + 1550) / 365),
                    78,
                ),
                ("B", 0, date(2025, 1, 1), approx(-30 / 365), 0),
            ],
        ),
        "unapplied_credits": (
            "account_id credit_kind unapplied_amount",
            [("B", "document", 30), ("B", "payment", 20)],
        ),
        "customer_statement": (
            "account_id line_no balance_after",
            [("A", 1, 100), ("A", 2, 150), ("A", 3, 90), ("A", 4, 50)]
            + [("B", 1, -30), ("B", 2, -50)],
        ),
        "days_sales_outstanding": (
            "closing_balance billed_amount days_outstanding",
            [(0, 0, None)] * 9
            + [(50, 0, None), (90, 50, approx(54)), (100, 100, approx(31))],
        ),
        "monthly_rollforward": (
            "opening_balance charged_amount credited_amount paid_amount closing_balance",
            [(0, 0, 0, 0, 0)] * 20
            + [
                (0, 0, 30, 0, -30),
                (0, 100, 0, 0, 100),
                (90, 0, 0, 40, 50),
                (100, 50, 0, 60, 90),
            ],
        ),
        "invoiced_by_salesperson_at_date": (
            "salesperson_code invoiced_amount",
            [("", -30), ("S1", 100), ("S2", 50)],
        ),
        "refresh_average_payment_days": (
            "",
            [(3, "A", 46, date(2025, 10, 31), "inserted")],
        ),
    }


class TestFeedAndHeaders(WorkedExample):
    """Change feed records covering every validation outcome.

    One change arrives exactly an hour late, and another an hour and one microsecond late.
    """

    TABLES = {
        "account_master": [account("A")],
        "code_definitions": [
            code("process", "P", "Sale"),
            code("process", "Q", "English", "EN"),
        ],
        "invoice_headers": [
            {
                "invoice_header_id": 1,
                "process_code": "P",
                "process_description": "own text",
            },
            {"invoice_header_id": 2, "process_code": "Q"},
        ],
        "account_transactions": [
            *(
                document("A", 1, None, transaction_id=i, application_id=i)
                for i in (1, 2, 3)
            ),
            document(
                "A", 1, transaction_id=4, application_id=1, application_code="invoi"
            ),
        ],
        "transaction_feed": [
            change(
                1, "U", 1, changed_at=datetime(2026, 2, 19, 23), office_code="x" * 10
            ),
            *[change(2, "D", 1, changed_at=datetime(2026, 2, 19, 22, 59, 59, 999_999))]
            * 2,
            change(3, "I", 1),
            change(4, "U", 2, transaction_date="20250229", amount_debit="x"),
            change(5, "I", None, transaction_date="20240229", amount_debit="1.234"),
            change(6, "I", None, office_code="x" * 11),
            change(7, "I", None, **account("a")),
            change(8, "I", None, **account("A"), application_id=3),
            change(9, "I", None, application_id=2, application_code="P"),
        ],
    }
    EXPECTED = {
        "load_transaction_feed": (
            "change_id verdict",
            [
                (1, "ok"),
                (2, "ok"),
                (3, "bad_change"),
                (4, "bad_date"),
                (5, "bad_amount"),
            ]
            + [
                (6, "too_long"),
                (7, "unknown_account"),
                (8, "unknown_header"),
                (9, "unknown_code"),
            ],
        ),
        "stream_hourly_feed_control": (
            "",
            [
                (datetime(2026, 2, 19, 22), "D", 2, 1, 1),
                (datetime(2026, 2, 19, 23), "U", 1, 1, 0),
            ],
        ),
        "stream_latest_document_change": (
            "transaction_id change_id change_count change_type",
            [(1, 2, 2, "D"), (2, 4, 1, "U")],
        ),
        "stream_invoice_header_match": (
            "transaction_id process_text",
            [(1, "Sale"), (2, "")],
        ),
    }
