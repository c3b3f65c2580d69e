"""Match payments to the documents they settle by exact amount.

Rules are applied in decreasing order of confidence, each to the entries still unmatched:

``same_amount``    one payment equals one invoice, the nearest earlier one if there are several;
``same_total``     a payment, or a series of installments, equals the total of any number of
                   documents that are consecutive by due date, net of credit notes among them;
``chosen_total``   a payment equals the total of a non-contiguous subset of documents;
``possible_total`` a total matches, but among so many candidates that it may be a false positive;
``earliest_due``   all other payments, such as lump sums on account, settle in due-date order.

The days between billing and payment only rank candidates and never exclude one. Equal amounts are
paired across the entire account. Totals are then searched within pages of the remaining open
entries (see ``equal_totals``). Each payment still unmatched is compared with every contiguous run
of the account's open documents, regardless of length or date distance (see ``account_runs``).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from duebook.operators.account_runs import match_account_runs, signed_cents
from duebook.operators.equal_totals import (
    POSSIBLE_TOTAL_RULE,
    Side,
    find_equal_total_matches,
)
from duebook.operators.joins import stack
from duebook.operators.ordered import (
    SkewAwareGroups,
    preceding_max,
    group_sum,
    running_count,
    running_sum,
)
from duebook.operators.settlement import PAYMENT, Settlement, is_document
from duebook.session import rows_per_task, get_shuffle_partitions
from duebook.sources.workspace import materialize

DEFAULT_PAGE_SIZE = 2_048

# Documents sort before payments on the same date.
TIME_ORDER = ("entry_date", "entry_kind", "entry_id")


def clear_by_amount(
    entries: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> Settlement:
    """Match entries from ``build_settlement_entries`` and settle each match, labeled by ``rule``.

    An account with more than ``page_size`` open entries is searched page by page in time order,
    again with the boundaries offset by half a page, and then as a whole for any remaining runs.
    Only then are its pages searched for the lowest-confidence installment matches.
    """
    due_on = greatest("payment_due_date", "entry_date")
    entries = entries.withColumn("due_on", due_on).drop("same_day_order")
    is_open = col("match_id").isNull()
    labeled = materialize(_match_same_amount(entries))
    unmatched = labeled.filter(is_open)
    open_counts = unmatched.groupBy("account_id").count()
    multi_page_accounts = materialize(
        open_counts.filter(col("count") > page_size).select("account_id")
    )
    single_page_entries = unmatched.join(multi_page_accounts, "account_id", "left_anti")
    single_page_entries = single_page_entries.withColumns(
        {"page": lit(0), "is_last": lit(True)}
    )
    results = [
        labeled.filter(~is_open),
        _search_pages(single_page_entries, _estimate_task_count(unmatched, page_size)),
    ]
    if not multi_page_accounts.isEmpty():
        results += _match_paged(
            unmatched.join(multi_page_accounts, "account_id", "left_semi"), page_size
        )

    by_due_date = stack(*results).withColumn("entry_date", col("due_on")).drop("due_on")
    by_due_date = materialize(by_due_date.fillna("earliest_due", "rule"))
    by_due_date = by_due_date.withColumn("same_day_order", col("entry_kind"))
    return Settlement(by_due_date, ("account_id", "match_id", "rule"))


def _match_same_amount(entries: DataFrame) -> DataFrame:
    """Pair each payment with the nearest earlier open invoice of the same amount.

    Both get the payment's ID as ``match_id``. Pairing is LIFO, as in bracket matching: a payment
    takes the last invoice at its nesting depth, so an unpaid invoice does not shift other pairs.
    Most amounts occur only on invoices or only on payments, and skip the sort by depth.
    """
    is_debt = col("is_debt")
    is_payment = ~is_document()
    candidates = entries.filter(is_debt | is_payment)
    amount_groups = SkewAwareGroups.of(candidates, ["account_id", "amount"], "entry_id")
    delta = when(is_debt, 1).otherwise(-1)
    measures = {
        "depth": running_sum(delta),
        "surplus": group_sum(delta),
        "size": group_sum(lit(1)),
    }
    with_depth = amount_groups.staged(
        amount_groups.accumulate(candidates, TIME_ORDER, **measures)
        .filter(F.abs("surplus") < col("size"))
        .withColumn("depth", col("depth") + is_payment.cast("int"))
    )
    # A subgroup can be oversized only if its parent is, and checking its size would repeat the sort.
    keys = (*amount_groups.keys, "depth")
    depth_groups = (
        SkewAwareGroups.of(with_depth, keys, "entry_id")
        if amount_groups.oversized
        else SkewAwareGroups(keys, "entry_id")
    )
    previous_invoice = preceding_max(when(is_debt, struct(*TIME_ORDER)))
    pairs = (
        depth_groups.accumulate(with_depth, TIME_ORDER, invoice=previous_invoice)
        .filter(is_payment & col("invoice").isNotNull())
        .withColumns({"match_id": col("entry_id"), "rule": lit("same_amount")})
        .select("match_id", "rule", inline(array("invoice", struct(*TIME_ORDER))))
    )
    return entries.join(pairs, list(TIME_ORDER), "left")


def _match_paged(entries: DataFrame, page_size: int) -> Iterator[DataFrame]:
    """Yield the entries matched in each pass over multi-page accounts, then the unmatched ones."""
    is_open = col("match_id").isNull()
    offsets = (0, page_size // 2)
    remaining = materialize(entries)
    for is_final_pass in (False, True):
        if is_final_pass:
            remaining = match_account_runs(remaining.filter(is_open), page_size)
            yield remaining.filter(~is_open)
        for offset in offsets:
            remaining = materialize(
                _match_totals(
                    remaining.filter(is_open), page_size, offset, is_final_pass
                )
            )
            yield remaining.filter(~is_open)
    yield remaining.filter(is_open)


def _match_totals(
    entries: DataFrame, page_size: int, offset: int, is_final_pass: bool
) -> DataFrame:
    """Split each account into pages, shortening the first by ``offset``, and search each page.

    ``is_last`` marks pages with no higher-confidence search to follow: on the final pass, or when
    the account fits on one page. Entries in the final pass have already been searched many times,
    so all of its matches are labeled ``POSSIBLE_TOTAL_RULE``.
    """
    accounts = SkewAwareGroups.of(entries, ["account_id"], "entry_id")
    numbered = accounts.accumulate(
        entries, TIME_ORDER, page=running_count(), size=group_sum(lit(1))
    )
    paged_entries = numbered.withColumns(
        {
            "page": floor((col("page") - 1 + offset) / page_size),
            "is_last": lit(is_final_pass) | (col("size") + offset <= page_size),
        }
    )
    labeled = _search_pages(
        paged_entries.drop("size"), _estimate_task_count(entries, page_size)
    )
    return (
        labeled.withColumn("rule", when(col("rule").isNotNull(), POSSIBLE_TOTAL_RULE))
        if is_final_pass
        else labeled
    )


def _estimate_task_count(entries: DataFrame, page_size: int) -> int:
    """Estimate the task count from rows rather than bytes, since the search is compute-heavy."""
    spark = entries.sparkSession
    return max(
        get_shuffle_partitions(spark),
        entries.count() // max(rows_per_task(spark), page_size),
    )


def _search_pages(paged_entries: DataFrame, num_partitions: int) -> DataFrame:
    """Label each match within a ``page`` with its ``rule`` and its first payment's ID."""

    def match_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        account_ids, pages, entry_ids, cents, is_last = (
            table[name].to_numpy()
            for name in ("account_id", "page", "entry_id", "cents", "is_last")
        )
        days = table["entry_date"].cast(pa.int32()).to_numpy()
        is_payment = pc.equal(table["entry_kind"], PAYMENT).to_numpy()
        boundaries = (
            np.flatnonzero(
                (account_ids[1:] != account_ids[:-1]) | (pages[1:] != pages[:-1])
            )
            + 1
        )

        match_ids = np.full(len(entry_ids), None)
        rules = np.full(len(entry_ids), None)
        for page_rows in np.split(np.arange(len(entry_ids)), boundaries):
            sides = page_rows[~is_payment[page_rows]], page_rows[is_payment[page_rows]]
            documents, payments = (
                Side(rows, cents[rows], days[rows]) for rows in sides
            )
            for document_rows, payment_rows, rule in find_equal_total_matches(
                documents, payments, is_last[page_rows[0]]
            ):
                rows = np.concatenate([document_rows, payment_rows])
                match_ids[rows], rules[rows] = int(entry_ids[payment_rows[0]]), rule
        for name, values in (("match_id", match_ids), ("rule", rules)):
            field = table.field(name)
            field_index = table.schema.get_field_index(name)
            table = table.set_column(field_index, field, pa.array(values, field.type))
        yield from table.drop_columns(["cents", "page", "is_last"]).to_batches()

    return (
        paged_entries.repartition(num_partitions, "account_id", "page")
        # A leading hash speeds up the sort, whose prefix comparison uses only the first column.
        .sortWithinPartitions(
            xxhash64("account_id", "page"), "account_id", "page", "due_on", "entry_id"
        )
        .withColumn("cents", signed_cents())
        .mapInArrow(match_pages, paged_entries.drop("page", "is_last").schema)
    )
