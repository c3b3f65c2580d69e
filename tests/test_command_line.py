"""Tests for running jobs by name from the CLI."""

from decimal import Decimal

import pytest

from duebook.__main__ import build_parser, main
from duebook.streaming.runner import Pace
from tests.builders import account, document, posting
from tests.compare import collect_rows


def test_job_accepts_parameters_and_does_not_overwrite_output(
    spark, make_books, tmp_path
):
    books = make_books(
        account_master=[account("A")],
        account_transactions=[document("A", 100, payment_due_date="2026-03-10")],
        general_ledger=[posting("A", 60)],
    )
    output_path = f"{tmp_path}/documents"
    command = [
        "customer_documents",
        books,
        "--balance-date",
        "20260301",
        "--output",
        output_path,
    ]
    main([*command, "--format", "csv"])
    output_df = spark.read.csv(output_path, header=True)
    assert collect_rows(output_df, "days_overdue", "total_balance") == [("9", "60.00")]
    with pytest.raises(Exception, match="already exists"):
        main(command)


@pytest.mark.parametrize(
    ("job", "options", "name", "value"),
    [
        ("monthly_rollforward", ["--year", "2024"], "year", 2024),
        ("monetary_unit_sample", ["--interval", "0.10"], "interval", Decimal("0.10")),
        (
            "publish_aging_reports",
            ["--balance-dates", "20260301"],
            "balance_dates",
            ["20260301"],
        ),
        (
            "stream_open_items",
            ["--every", "5 minutes"],
            "pace",
            Pace(every="5 minutes"),
        ),
    ],
)
def test_option_types_are_inferred_from_defaults(job, options, name, value):
    assert getattr(build_parser().parse_args([job, "books", *options]), name) == value
