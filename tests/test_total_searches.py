"""Test that equal-total searches prune the search space without losing matches."""

from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations
from random import Random

import numpy as np
import pytest

from duebook.operators import account_runs, equal_totals
from duebook.operators.equal_totals import Side
from duebook.session import TASK_ROWS_SETTING
from tests.compare import collect_rows

ENTRIES_SCHEMA = """account_id string, entry_kind string, entry_id long, entry_date date, due_on date,
    is_debt boolean, amount decimal(18, 2), match_id long, rule string"""


def make_side(cents):
    return Side(
        np.arange(len(cents)), np.array(cents, np.int64), np.zeros(len(cents), np.int32)
    )


def entry(kind, entry_id, cents):
    entry_date = date(2020, 1, 1) + timedelta(entry_id)
    is_debt = kind == "document" and cents > 0
    return (
        "A",
        kind,
        entry_id,
        entry_date,
        entry_date,
        is_debt,
        Decimal(abs(cents)) / 100,
        None,
        None,
    )


def test_matches_many_installments_without_exhaustive_search(monkeypatch):
    rng = Random(1)
    calls = []
    original_run = equal_totals._Page._run
    monkeypatch.setattr(
        equal_totals._Page, "_run", lambda *args: calls.append(1) or original_run(*args)
    )
    billed, paid = (
        [rng.randrange(10**11, 10**12) for _ in range(200)] for _ in range(2)
    )
    billed[70] = sum(paid[20:170]) - billed[71]
    ((documents, payments, _),) = equal_totals.find_equal_total_matches(
        make_side(billed), make_side(paid)
    )
    assert documents.tolist() == [70, 71] and payments.tolist() == list(range(20, 170))
    assert len(calls) < len(paid)


def test_subset_sum_feasibility_check_matches_brute_force():
    amounts = Random(2).sample(range(100, 900), 9)
    totals = {
        sum(subset) for size in range(10) for subset in combinations(amounts, size)
    }
    for cents in range(900, 6_000):
        assert equal_totals._can_add_up(amounts, cents) == (cents in totals)


def test_feasibility_pruning_does_not_change_subset_search_results(monkeypatch):
    rng = Random(3)
    pages = [
        make_side(rng.sample(range(500, 60_000), rng.randint(2, 60)))
        for _ in range(400)
    ]
    totals = [
        sum(rng.sample(page.cents.tolist(), min(3, len(page.cents)))) for page in pages
    ]

    def find_subsets():
        subsets = (
            equal_totals._find_subset(page, cents, 0)
            for page, cents in zip(pages, totals)
        )
        return [indices if indices is None else indices.tolist() for indices in subsets]

    pruned_results = find_subsets()
    monkeypatch.setattr(equal_totals, "_can_add_up", lambda *_: True)
    assert pruned_results == find_subsets() and 50 < pruned_results.count(None) < 350


@pytest.mark.parametrize("block_entries, task_rows", [(4, 1), (10, 100_000)])
def test_later_passes_search_only_blocks_near_matched_entries(
    spark, configure, monkeypatch, block_entries, task_rows
):
    searched_counts = []
    make_tiles = account_runs._tiles

    def tiles_spy(*args):
        tiles_df = make_tiles(*args)
        searched_counts.append(
            len(set(collect_rows(tiles_df, "block"))) * block_entries
        )
        return tiles_df

    monkeypatch.setattr(account_runs, "_tiles", tiles_spy)
    configure(TASK_ROWS_SETTING, task_rows)
    billed = [700_000] * 98 + [101, 1_015, 2_020, -50, 202] + [700_000] * 97
    rows = [entry("document", *args) for args in enumerate(billed)]
    rows += [entry("payment", *args) for args in enumerate([253, 3_035, 777], 500)]
    matches_df = account_runs.match_account_runs(
        spark.createDataFrame(rows, ENTRIES_SCHEMA), block_entries
    )
    expected = {500: (98, 101, 102, 500), 501: (99, 100, 501)}
    assert set(
        collect_rows(matches_df.filter("rule = 'same_total'"), "match_id", "entry_id")
    ) == {
        (match_id, entry_id)
        for match_id, entry_ids in expected.items()
        for entry_id in entry_ids
    }
    assert matches_df.filter("match_id is null").count() == len(rows) - 7
    assert (
        searched_counts[0] == len(billed)
        and max(searched_counts[1:]) <= 4 * block_entries
    )
