"""Test that prefilters avoid shuffling valid rows and false positives do not affect results."""

import pytest

from duebook import Books
from duebook.jobs import database
from duebook.operators import sieve
from duebook.session import TASK_ROWS_SETTING
from tests.builders import account, document
from tests.compare import collect_rows


@pytest.mark.parametrize("cells, most_checked", [(sieve.SIEVE_CELLS, 5), (1, 500)])
def test_load_runs_row_level_checks_only_on_prefilter_candidates(
    spark, make_books, tmp_path, configure, monkeypatch, cells, most_checked
):
    checked_counts = []
    flag_orphans = database.flag_orphans

    def flag_orphans_spy(df, parents, key):
        if key == ("transaction_id",):
            checked_counts.append(df.count())
        return flag_orphans(df, parents, key)

    def make_row(transaction_id, account_id="A", amount=1):
        null_foreign_keys = dict.fromkeys(
            ["application_id", "application_code", "debit_reason_code"]
        )
        return {
            **document(account_id, amount),
            **null_foreign_keys,
            "transaction_id": transaction_id,
        }

    monkeypatch.setattr(database, "flag_orphans", flag_orphans_spy)
    monkeypatch.setattr(sieve, "SIEVE_CELLS", cells)
    configure(TASK_ROWS_SETTING, 300)
    documents = [
        *map(make_row, range(3_000)),
        make_row(1),
        make_row(0, amount=2),
        make_row(3_000, "unknown"),
    ]
    folder = make_books(account_master=[account("A")], account_transactions=documents)
    db = database.ReceivablesDatabase(spark, str(tmp_path / "database"))
    db.load(Books.from_folder(spark, folder))

    ids = collect_rows(db.table("account_transactions").read(), "transaction_id")
    assert sorted(ids) == [(i,) for i in range(1, 3_000)]
    assert collect_rows(db.quarantine.read(), "broken_rule", "copies") == [
        ("account_id not in account_master", 1),
        *[("key held by different rows", 1)] * 2,
        (None, 2),
    ]
    assert 5 <= sum(checked_counts) <= most_checked
