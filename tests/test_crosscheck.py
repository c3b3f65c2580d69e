"""Compare every job expressible in SQL against its reference query on DuckDB."""

import pytest

from duebook.catalog import JOBS
from duebook.crosscheck import has_sql
from duebook.session import TASK_ROWS_SETTING
from tests.compare import assert_matches_sql

JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]

# One job per strategy for processing a group or graph that is too large for a single task.
SKEW_AWARE_JOBS = [
    "aging_report",
    "append_new_documents",
    "backdated_postings",
    "balance_key_impact",
    "customer_statement",
    "distance_to_delinquent_customer",
    "fifo_payment_allocation",
    "group_credit_exposure",
    "invoice_amount_outliers",
    "invoice_number_gaps",
    "invoice_settlement",
    "ledger_reconciliation",
    "load_transaction_feed",
    "monetary_unit_sample",
    "month_end_aging_history",
    "receivables_concentration",
    "refresh_open_items",
    "running_balance",
    "stream_unsettled_invoices",
    "suspected_duplicate_payments",
    "unapplied_credits",
    "vendor_open_items",
]


class TestOnEdgeCaseData:
    @pytest.fixture(scope="class")
    @staticmethod
    def books(awkward_books):
        return awkward_books

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_job_matches_reference_sql(self, job_results, books, name):
        assert_matches_sql(job_results[name].result(), name, books)


class TestOnSampleData:
    @pytest.fixture(scope="class")
    @staticmethod
    def books(sample_books):
        return sample_books

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_job_matches_reference_sql(self, job_results, books, name):
        assert_matches_sql(job_results[name].result(), name, books)


class TestWithLowTaskRowLimit:
    @pytest.fixture(scope="class")
    @staticmethod
    def books(spark, awkward_books):
        """Use many shuffle partitions so that even moderately sized groups count as skewed."""
        original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", "64")
        spark.conf.set(TASK_ROWS_SETTING, "12")
        yield awkward_books
        spark.conf.unset(TASK_ROWS_SETTING)
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)

    @pytest.mark.parametrize("name", SKEW_AWARE_JOBS)
    def test_splitting_skewed_groups_preserves_results(self, job_results, books, name):
        assert_matches_sql(job_results[name].result(), name, books)
