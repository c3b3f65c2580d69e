"""Tests for running jobs when all source tables are empty."""

import pytest

from duebook.catalog import JOBS
from tests.builders import write_books

# These jobs emit summary rows even when the input is empty.
FIXED_ROW_COUNTS = {"approx_column_profile": 30, "load_receivables_database": 17}


@pytest.fixture(scope="module")
def books(tmp_path_factory):
    return write_books(tmp_path_factory.mktemp("empty"), {})


class TestOnEmptyBooks:
    @pytest.mark.parametrize("name", sorted(JOBS.keys() - {"load_csv_documents"}))
    def test_job_returns_no_rows_or_zero_counts(self, job_results, name):
        rows = job_results[name].result().to_pylist()
        assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
        assert all(
            isinstance(value, str) or value == 0
            for row in rows
            for value in row.values()
        )
