"""Test that sketch-based estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, when

from duebook import Books
from duebook.crosscheck import sql_for
from duebook.plans import activity, aging, quality
from tests.builders import read_tables
from tests.compare import assert_matches_sql, collect_rows, run_sql


@pytest.fixture(params=["awkward_books", "sample_books"])
def books(request):
    return request.getfixturevalue(request.param)


def within_tolerance(expected):
    return pytest.approx(expected, rel=0.03)


def test_days_late_quantiles_match_exact_ranks(spark, books):
    documents = read_tables(books, "account_transactions")["account_transactions"]
    documents_by_id = {row["transaction_id"]: row for row in documents}
    days_late_by_office = defaultdict(list)
    for item in run_sql(books, sql_for("open_items")).to_pylist():
        row = documents_by_id[item["transaction_id"]]
        if item["remaining_invoice_balance"] > 0 and row["payment_due_date"]:
            days_late_by_office[row["office_code"]].append(
                (date(2026, 1, 1) - row["payment_due_date"]).days
            )

    quantiles = collect_rows(aging.approx_days_late_quantiles(spark, books))
    assert len(quantiles) == 4 * len(days_late_by_office)
    for office, percentile, count, days in quantiles:
        values = sorted(days_late_by_office[office])
        assert count == len(values) and days in values
        assert (
            bisect_left(values, days)
            <= percentile * count / 100
            <= bisect_right(values, days)
        )


def test_active_customer_estimates_are_close_to_distinct_counts(spark, books):
    customers_by_office_month = defaultdict(list)
    for row in read_tables(books, "account_transactions")["account_transactions"]:
        txn_date = row["transaction_date"]
        if row["account_type_code"] == 3 and row["account_id"] is not None and txn_date:
            customers_by_office_month[
                row["office_code"], txn_date.year * 12 + txn_date.month
            ].append(row["account_id"])

    estimates = collect_rows(activity.approx_active_customers(spark, books))
    assert len(estimates) == len(customers_by_office_month)
    for office, start, *counts in estimates:
        monthly_ids = [
            customers_by_office_month[office, start.year * 12 + start.month - lag]
            for lag in range(12)
        ]
        assert counts == [
            len(monthly_ids[0]),
            within_tolerance(len(set(monthly_ids[0]))),
            within_tolerance(len(set().union(*monthly_ids))),
        ]


def test_column_profile_has_exact_counts_and_close_distinct_estimates(spark, books):
    fact_tables = (
        "account_transactions",
        "general_ledger",
        "payments",
        "invoice_headers",
    )
    tables = read_tables(books, *fact_tables)
    profile = collect_rows(quality.approx_column_profile(spark, books))
    assert len(profile) == 30
    for table, column, *counts in profile:
        values = [row[column] for row in tables[table]]
        expected_distinct = within_tolerance(len(set(values) - {None}))
        assert counts == [
            len(values),
            values.count(None),
            values.count(""),
            expected_distinct,
        ]


def test_heavy_hitters_are_exact_within_sketch_capacity(spark, books):
    assert_matches_sql(
        activity.approx_heavy_accounts(spark, books), "exact_heavy_accounts", books
    )


def test_detects_heavy_hitters_when_accounts_exceed_sketch_capacity(spark):
    # Per 10,000 documents, three accounts get 3,000, 20 and 9; the rest have unique account IDs.
    row_id = col("id")
    bucket = row_id % 10_000
    account_id = (
        when(bucket < 3_000, "")
        .when(bucket < 3_020, "a:b")
        .when(bucket < 3_029, "light")
    )
    documents_df = spark.range(500_000).select(
        lit(3).alias("account_type_code"),
        account_id.otherwise(row_id.cast("string")).alias("account_id"),
    )
    assert collect_rows(
        activity.approx_heavy_accounts(spark, Books(lambda _: documents_df))
    ) == [
        (3, "", pytest.approx(150_000, abs=100), 500_000),
        (3, "a:b", pytest.approx(1_000, abs=100), 500_000),
    ]
