"""FIFO settlement of debts against credits, using two ordered passes per account.

Each debt covers an interval of the account's cumulative debt amount, oldest first, and each credit
an interval of its cumulative credit amount, in application order. A credit is allocated to a debt
where their intervals overlap. The first pass computes the interval endpoints. The second finds the
debt and credit containing each endpoint. This avoids a debt-to-credit join, so the work is linear.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    datediff,
    greatest,
    least,
    lit,
    struct,
    when,
)

from duebook.functions.accounts import is_identified_customer
from duebook.functions.dates import DateLike, day
from duebook.functions.money import AMOUNT, clamp, or_zero
from duebook.operators.joins import skew_join, stack
from duebook.operators.ordered import (
    SkewAwareGroups,
    WindowAggregate,
    group_sum,
    running_min,
    running_sum,
)
from duebook.sources.books import Books

DOCUMENT = "document"
PAYMENT = "payment"

# Same-day debts sort by document number, and same-day credits by kind: documents before payments.
ENTRY_ORDER = ("entry_date", "same_day_order", "entry_id")


def build_customer_entries(documents: DataFrame, payments: DataFrame) -> DataFrame:
    """Union customer documents and payments; ``entry_amount`` is the signed change in balance."""
    return stack(
        documents.filter(is_identified_customer()).select(
            lit(DOCUMENT).alias("entry_kind"),
            col("transaction_id").alias("entry_id"),
            "account_id",
            col("transaction_date").alias("entry_date"),
            col("current_balance").alias("entry_amount"),
            "reference_number",
            "payment_due_date",
        ),
        payments.filter(is_identified_customer()).select(
            lit(PAYMENT).alias("entry_kind"),
            col("payment_id").alias("entry_id"),
            "account_id",
            col("payment_date").alias("entry_date"),
            (-col("amount")).alias("entry_amount"),
        ),
    )


def is_document() -> Column:
    """Return true for document entries and false for payments."""
    return col("entry_kind") == DOCUMENT


def build_settlement_entries(documents: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the dated entries eligible for settlement, with ``is_debt`` and unsigned ``amount``.

    Charges are debts. Credit notes and incoming payments are credits. Outgoing payments are
    excluded.
    """
    signed_amount = col("entry_amount")
    is_debt = is_document() & (signed_amount > 0)
    same_day_order = when(is_debt, col("reference_number")).otherwise(col("entry_kind"))
    return (
        build_customer_entries(documents, payments)
        .filter(col("entry_date").isNotNull() & (is_debt | (signed_amount < 0)))
        .withColumns({"is_debt": is_debt, "same_day_order": same_day_order})
        .withColumn("amount", F.abs(signed_amount))
        .drop("entry_amount", "reference_number")
    )


def remaining_amount(offsetting_total: Column | str) -> Column:
    """Return an entry's unallocated amount after applying ``offsetting_total`` in FIFO order."""
    return clamp(col("ends_at") - or_zero(offsetting_total), "amount").cast(AMOUNT)


class Settlement:
    """FIFO settlement of ``entries``, which have the schema of ``build_settlement_entries``.

    A credit is allocated only to debts with the same values in ``partition_cols``.
    """

    def __init__(
        self, entries: DataFrame, partition_cols: Sequence[str] = ("account_id",)
    ):
        self._entries = entries
        self._within = partition_cols
        self._accounts = SkewAwareGroups.of(entries, partition_cols, "entry_id")
        # First-pass results for regular and oversized accounts, memoized for reuse across views.
        self._lined_up: dict[bool, DataFrame] = {}

    @classmethod
    def of(cls, books: Books, through: DateLike | None = None) -> Settlement:
        """Build the settlement for all customers; ``through`` is an optional inclusive end date."""
        entries = build_settlement_entries(books.documents, books.payments)
        if through is not None:
            entries = entries.filter(col("entry_date") <= day(through))
        return cls(entries)

    def end_points(self) -> DataFrame:
        """Return each entry with the allocation interval that ends at its endpoint.

        ``allocated_amount`` is the interval's length, allocated from ``credit`` to ``debt``; both
        are structs of entry columns. The amount is null where either side is exhausted, and for a
        credit that shares its endpoint with a debt, whose row already holds the allocation.
        """
        is_debt = col("is_debt")
        ends_at = col("ends_at")
        common_cols = ("ends_at", "amount", "entry_id", "entry_date")
        endpoints = self._walk_back(
            debt=running_min(when(is_debt, struct(*common_cols, "payment_due_date"))),
            credit=running_min(when(~is_debt, struct(*common_cols, "entry_kind"))),
        ).drop("open_amount")
        starts_at = greatest(
            col("debt.ends_at") - col("debt.amount"),
            col("credit.ends_at") - col("credit.amount"),
        )
        has_allocation = col("credit").isNotNull() & (
            is_debt | (col("debt.ends_at") > ends_at)
        )
        return endpoints.withColumn(
            "allocated_amount", when(has_allocation, ends_at - starts_at).cast(AMOUNT)
        )

    def allocations(self) -> DataFrame:
        """Return one row per matched debt and credit pair, with its ``allocated_amount``."""
        return (
            self.end_points()
            .filter(col("allocated_amount").isNotNull())
            .select(
                *self._within,
                col("debt.entry_id").alias("transaction_id"),
                col("debt.payment_due_date").alias("payment_due_date"),
                col("credit.entry_kind").alias("credit_kind"),
                col("credit.entry_id").alias("credit_id"),
                col("credit.entry_date").alias("credit_date"),
                "allocated_amount",
                datediff("credit.entry_date", "debt.entry_date").alias(
                    "days_to_credit"
                ),
            )
        )

    def debts(self) -> DataFrame:
        """Return each debt with its ``open_amount`` and, if fully paid, its ``settled_date``.

        ``settled_date`` is the date of the last credit applied, or the debt's own date if prepaid.
        """
        is_credit = ~col("is_debt")
        endpoints = self._walk_back(
            completed_on=running_min(when(is_credit, col("entry_date")))
        )
        settled_date = when(
            col("completed_on").isNotNull(), greatest("completed_on", "entry_date")
        )
        return (
            endpoints.filter("is_debt")
            .withColumn("settled_date", settled_date)
            .drop("completed_on")
        )

    def remainders(self) -> DataFrame:
        """Return every debt and credit with its unallocated amount as ``remainder``."""
        is_debt = col("is_debt")
        amount = col("amount")
        debt = when(is_debt, amount)
        credit = when(~is_debt, amount)
        positions = self._accounts.accumulate(
            self._entries,
            ENTRY_ORDER,
            owed=running_sum(debt),
            received=running_sum(credit),
            all_owed=group_sum(debt),
            all_received=group_sum(credit),
        ).withColumn("ends_at", when(is_debt, col("owed")).otherwise(col("received")))
        offsetting_total = when(is_debt, col("all_received")).otherwise(col("all_owed"))
        return positions.select(
            *self._entries.columns,
            remaining_amount(offsetting_total).alias("remainder"),
        )

    def unused_credits(self) -> DataFrame:
        """Return the credits in excess of their account's total debt, with ``unapplied_amount``.

        A surplus consists of the newest credits, so only accounts with a surplus are sorted.
        """
        amount, accounts = col("amount"), self._accounts
        surpluses = (
            self._entries.groupBy(*self._within)
            .agg(
                F.sum(when(col("is_debt"), -amount).otherwise(amount)).alias("surplus")
            )
            .filter(col("surplus") > 0)
        )
        credits = skew_join(
            self._entries.filter(~col("is_debt")), surpluses, self._within
        )
        running_totals = accounts.accumulate(
            accounts.staged(credits),
            ENTRY_ORDER,
            descending=True,
            with_newer=running_sum(amount),
        )
        remaining_surplus = col("surplus") - col("with_newer") + amount
        return running_totals.filter(remaining_surplus > 0).select(
            col("entry_kind").alias("credit_kind"),
            col("entry_id").alias("credit_id"),
            *self._within,
            col("entry_date").alias("credit_date"),
            amount.alias("credit_amount"),
            least(remaining_surplus, amount).cast(AMOUNT).alias("unapplied_amount"),
        )

    def open_on(
        self, as_of_dates: Sequence[date], follow_ups: Sequence[date] | None = None
    ) -> DataFrame:
        """Return one row per debt and as-of date (``open_on``) on which it had an ``open_amount``.

        ``follow_ups`` pairs each date with a later one, ``follow_up_on``, on which the debt had
        ``follow_up_amount`` outstanding. Debts and credits are ordered by date, so each historical
        snapshot is a prefix of the current sequence and a single pass covers all dates.
        """
        date_pairs = list(zip(as_of_dates, follow_ups or as_of_dates, strict=True))
        credited_cols = {
            cutoff: f"credited_{cutoff:%Y%m%d}"
            for pair in date_pairs
            for cutoff in pair
        }
        is_debt = col("is_debt")
        entry_date = col("entry_date")
        credit_sums = [
            F.sum(when(entry_date <= day(cutoff), col("amount"))).alias(name)
            for cutoff, name in credited_cols.items()
        ]

        def join_credit_totals(
            entries: DataFrame, accounts: SkewAwareGroups
        ) -> DataFrame:
            debts = entries.filter(is_debt & (entry_date <= day(max(as_of_dates))))
            credits = entries.filter(~is_debt).groupBy(*self._within).agg(*credit_sums)
            # Oversized accounts are few enough to broadcast; the rest reuse the sort's shuffle.
            return accounts.accumulate(
                debts, ENTRY_ORDER, ends_at=running_sum("amount")
            ).join(
                broadcast(credits) if accounts.oversized else credits,
                list(self._within),
                "left",
            )

        snapshots = [
            value
            for as_of, follow_up in date_pairs
            for value in (
                day(as_of),
                credited_cols[as_of],
                day(follow_up),
                credited_cols[follow_up],
            )
        ]
        return (
            self._accounts.apart(self._entries, join_credit_totals)
            .filter(col("ends_at") > or_zero(credited_cols[min(as_of_dates)]))
            .select(
                *self._entries.columns,
                "ends_at",
                F.stack(lit(len(date_pairs)), *snapshots).alias(
                    "open_on", "credited", "follow_up_on", "credited_later"
                ),
            )
            .filter(col("entry_date") <= col("open_on"))
            .filter(col("ends_at") > or_zero("credited"))
            .withColumn("open_amount", remaining_amount("credited"))
            .withColumn("follow_up_amount", remaining_amount("credited_later"))
            .drop("credited", "credited_later")
        )

    def _walk_back(self, **aggregates: WindowAggregate) -> DataFrame:
        """Compute window ``aggregates`` over debts and credits in descending ``ends_at`` order."""

        def accumulate_descending(
            entries: DataFrame, accounts: SkewAwareGroups
        ) -> DataFrame:
            is_oversized = bool(accounts.oversized)
            if is_oversized not in self._lined_up:
                self._lined_up[is_oversized] = _compute_cumulative_positions(
                    entries, accounts
                )
            positions = self._lined_up[is_oversized]
            return accounts.accumulate(
                positions, ["ends_at"], descending=True, **aggregates
            )

        return self._accounts.apart(self._entries, accumulate_descending)


def _compute_cumulative_positions(
    entries: DataFrame, accounts: SkewAwareGroups
) -> DataFrame:
    """Compute each entry's endpoint ``ends_at`` and each debt's ``open_amount`` (first pass)."""
    is_debt = col("is_debt")
    amount = col("amount")
    credit = when(~is_debt, amount)
    # Stage oversized accounts, since filtering for their rows requires a scan of all accounts.
    totals = accounts.accumulate(
        accounts.staged(entries),
        ENTRY_ORDER,
        owed=running_sum(when(is_debt, amount)),
        received=running_sum(credit),
        credited=group_sum(credit),
    )
    positions = totals.withColumns(
        {
            # A credit's same_day_order is its kind. Deriving entry_kind from it gives allocations
            # and debts the same shuffle columns, so a query using both scans and shuffles once.
            "entry_kind": when(is_debt, DOCUMENT).otherwise(col("same_day_order")),
            "ends_at": when(is_debt, col("owed")).otherwise(col("received")),
            "open_amount": when(is_debt, remaining_amount("credited")),
        }
    )
    return accounts.staged(
        positions.drop("owed", "received", "credited", "same_day_order")
    )
