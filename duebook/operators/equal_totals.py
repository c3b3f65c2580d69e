"""Find subsets of documents that sum to a payment, within one page of an account's open entries.

Payments are processed in the order received. Each is matched to the nearest subset with an equal
total, which is then removed from the page, so the same total can match repeatedly. Strategies run
from simplest to most complex, and each is tried for all payments before the next:

1. a run of consecutive documents, of any length;
2. a run paid in several consecutive installments;
3. all open documents from the oldest onward, or from the newest backward, except one;
4. any subset of the documents nearest to the payment;
5. a run paid in more installments than strategy 2 covered.

The more subsets a strategy tries, the more likely a false match becomes. Strategies 2 to 4
therefore stop before that probability exceeds ``MAX_FALSE_MATCH_PROBABILITY``; the amount in cents
determines how many subsets it can distinguish. Strategy 5 never stops early, and labels a match
``POSSIBLE_TOTAL_RULE`` if too many other runs are at least as near.

Most searches find nothing, so each is preceded by a cheap pre-check with no false negatives.
"""

import math
import sys
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

MAX_FALSE_MATCH_PROBABILITY = 0.02

# Rule for an exact match found among so many candidates that it may be a false positive.
POSSIBLE_TOTAL_RULE = "possible_total"

# Amounts above this cap are treated as no more distinctive, since large amounts are often round.
MAX_INFORMATIVE_CENTS = 5_000_000

# Paying one day before billing gives the same distance as paying this many days after it.
ADVANCE_PENALTY = 10

# Limits the memory used by a pre-check. One that would exceed the limit prunes nothing.
_MAX_PAIRS = 2**22

# Row i of the n-th mask table holds the n bits of i. Nine 18-digit amounts sum within 64 bits.
_SUBSET_BATCH_SIZE = 9
_SUBSET_MASKS = [
    (np.arange(2**n)[:, None] >> np.arange(n)) & 1
    for n in range(_SUBSET_BATCH_SIZE + 1)
]

# Subsets are counted by total, quantized into steps. The counts are bit-packed into one integer.
_STEPS, _DIGIT_BITS = 128, 24
_DIGIT_MASK = 2**_DIGIT_BITS - 1
_PACKED_ONES = sum(1 << _DIGIT_BITS * step for step in range(_STEPS + 1))

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Side(NamedTuple):
    """Ordered open documents or payments, as arrays of row indexes, signed cents and days."""

    rows: np.ndarray
    cents: np.ndarray
    days: np.ndarray

    def without(self, indexes: np.ndarray | slice) -> "Side":
        """Return a copy without the matched entries at ``indexes``."""
        drop_mask = np.zeros(len(self.rows), bool)
        drop_mask[indexes] = True
        keep_mask = ~drop_mask
        return Side(self.rows[keep_mask], self.cents[keep_mask], self.days[keep_mask])


SearchFn = Callable[[Side, int, int], np.ndarray | None]
CandidateMatch = tuple[int, np.ndarray, str]
Match = tuple[np.ndarray, np.ndarray, str]


def find_equal_total_matches(
    documents: Side, payments: Side, is_last: bool = True
) -> Iterator[Match]:
    """Yield the document rows, payment rows and rule of each match.

    Strategy 5 runs only on the last pass (``is_last``), so it cannot consume entries that belong
    to a higher-confidence match.
    """
    page = _Page(documents, payments)

    def match_payments(
        num_payments: int = 1, search: SearchFn | None = None
    ) -> Iterator[Match]:
        nonlocal page
        payment_index = 0
        while page.can_pay_in(payment_index + num_payments) and (
            candidate := (
                page.next_set(search, payment_index)
                if search
                else page.next_run(payment_index, num_payments)
            )
        ):
            payment_index, document_indexes, rule = candidate
            payment_slice = slice(payment_index, payment_index + num_payments)
            yield page.documents.rows[document_indexes], page.payments.rows[
                payment_slice
            ], rule
            page = _Page(
                page.documents.without(document_indexes),
                page.payments.without(payment_slice),
            )

    yield from match_payments()
    num_payments = 2
    while page.can_pay_in(num_payments) and page.is_telling(
        num_payments, len(page.documents.rows)
    ):
        yield from match_payments(num_payments)
        num_payments += 1
    yield from match_payments()
    for search in (_find_all_but_one, _find_subset):
        yield from match_payments(search=search)
    if is_last and page.can_pay_in(num_payments):
        while page.can_pay_in(num_payments):
            yield from match_payments(num_payments)
            num_payments += 1
        yield from match_payments()


class _Page:
    """Open entries and their cached search state, rebuilt after each match."""

    def __init__(self, documents: Side, payments: Side):
        self.documents = documents
        self.payments = payments
        self._borders: range | set[int] = range(len(payments.rows) + 1)
        # Pruning the payment boundaries costs about as much as this many failed searches.
        self._misses_left = len(payments.rows) // 4 + 1

    def can_pay_in(self, num_payments: int) -> bool:
        return num_payments <= len(self.payments.rows) and len(self.documents.rows) > 0

    def is_telling(self, num_payments: int, num_runs: int) -> bool:
        return (num_payments - 1) * num_runs <= self._sets_told_apart

    def next_set(self, search: SearchFn, start: int) -> CandidateMatch | None:
        """Return the first match that ``search`` finds for a payment at or after ``start``."""
        payments = zip(
            self.payments.cents[start:].tolist(), self.payments.days[start:].tolist()
        )
        for payment_index, (cents, day) in enumerate(payments, start):
            if (document_indexes := search(self.documents, cents, day)) is not None:
                return payment_index, document_indexes, "chosen_total"
        return None

    def next_run(self, start: int, num_payments: int) -> CandidateMatch | None:
        """Find the first ``num_payments`` consecutive payments from ``start`` that match a run."""
        if not self._borders:
            return None
        totals = self.payments.cents
        if num_payments > 1:
            totals = self._paid[num_payments:] - self._paid[:-num_payments]
        for payment_index in range(start, len(totals)):
            if (
                payment_index in self._borders
                and payment_index + num_payments in self._borders
            ):
                day = int(self.payments.days[payment_index])
                if (
                    document_indexes := self._run(totals[payment_index], day)
                ) is not None:
                    return (
                        payment_index,
                        document_indexes,
                        self._rule(document_indexes, day, num_payments),
                    )
                self._misses_left -= 1
                if self._misses_left == 0:
                    self._narrow_borders()
        return None

    @cached_property
    def _sets_told_apart(self) -> float:
        return max_candidate_subsets(float(np.abs(self.documents.cents).mean()))

    @cached_property
    def _paid(self) -> np.ndarray:
        return _prefix_sums(self.payments.cents)

    @cached_property
    def _billed(self) -> tuple[np.ndarray, np.ndarray]:
        """The documents' prefix sums in ascending order, and their original indexes."""
        sums = _prefix_sums(self.documents.cents)
        indexes = sums.argsort(kind="stable")
        return sums[indexes], indexes

    def _run(self, cents: int, day: int) -> np.ndarray | None:
        """Find the nearest run whose prefix sums differ by ``cents``, taking the shortest on ties."""
        sums, indexes = self._billed
        target_sums = sums + cents
        end_positions = sums.searchsorted(target_sums, "right") - 1
        (candidates,) = (sums[end_positions] == target_sums).nonzero()
        if not len(candidates):
            return None
        best = candidates[0]
        if len(candidates) > 1:
            starts = indexes[candidates]
            ends = indexes[end_positions[candidates]]
            distances = distance(self.documents.days[ends - 1], day)
            best = candidates[
                np.lexsort([starts, ends - starts, distances, ends <= starts])[0]
            ]
        start = indexes.item(best)
        end = indexes.item(end_positions[best])
        return np.arange(start, end) if start < end else None

    def _rule(self, document_indexes: np.ndarray, day: int, num_payments: int) -> str:
        if num_payments > 1 and not self.is_telling(
            num_payments, len(self.documents.rows)
        ):
            distances = distance(self.documents.days, day)
            if not self.is_telling(
                num_payments,
                np.count_nonzero(distances <= distances[document_indexes[-1]]),
            ):
                return POSSIBLE_TOTAL_RULE
        return get_contiguous_match_rule(len(document_indexes) + num_payments)

    def _narrow_borders(self) -> None:
        """Prune payment boundaries to those where a match of any size can start or end.

        Payments that equal a run leave the balance (billed minus paid) unchanged, so a single sort
        of all balances reveals every match as a duplicate value.
        """
        billed_sums = self._billed[0]
        paid_sums = self._paid[:, None]
        if len(billed_sums) * len(paid_sums) > _MAX_PAIRS:
            return
        billed_sums = np.concatenate(
            [billed_sums[:1], billed_sums[1:][billed_sums[1:] != billed_sums[:-1]]]
        )
        balances = (billed_sums - paid_sums).ravel()
        balances.sort()
        duplicates = balances[1:][balances[1:] == balances[:-1]]
        if not len(duplicates):
            self._borders = set()
        elif len(duplicates) <= len(billed_sums):
            target_sums = duplicates + paid_sums
            is_match = (
                billed_sums.take(billed_sums.searchsorted(target_sums), mode="clip")
                == target_sums
            )
            self._borders = set(is_match.nonzero()[0].tolist())


def _prefix_sums(cents: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(cents) + 1, np.int64)
    np.add.accumulate(cents, out=sums[1:])
    return sums


def get_contiguous_match_rule(entries: int) -> str:
    """Return the rule for a contiguous match, given its total number of documents and payments."""
    return "same_total" if entries > 2 else "same_amount"


def max_candidate_subsets(cents: float) -> float:
    """Return how many subsets can be tried for this amount within the false match threshold."""
    return MAX_FALSE_MATCH_PROBABILITY * min(cents, MAX_INFORMATIVE_CENTS)


def distance(billing_days: np.ndarray, payment_day: int) -> np.ndarray:
    """Return the distance in days from billing to payment, penalizing advance payments."""
    return np.maximum(
        payment_day - billing_days, ADVANCE_PENALTY * (billing_days - payment_day)
    )


def _find_all_but_one(documents: Side, cents: int, day: int) -> np.ndarray | None:
    """Find a prefix or suffix of the billed documents, less one disputed, that sums to ``cents``."""
    (billed_indexes,) = (documents.days <= day).nonzero()
    # Runs of up to n documents, each with one excluded, give about n squared subsets.
    max_length = math.isqrt(int(MAX_FALSE_MATCH_PROBABILITY * max(cents, 0))) + 1
    for indexes in (billed_indexes[:max_length], billed_indexes[::-1][:max_length]):
        amounts = documents.cents[indexes].tolist()
        if set(amounts).isdisjoint(accumulate(amounts, initial=-cents)):
            continue
        excess, first_index_by_amount = -cents, {}
        for i, amount in enumerate(amounts):
            excess += amount
            if excess in first_index_by_amount:
                return np.delete(indexes[: i + 1], first_index_by_amount[excess])
            first_index_by_amount.setdefault(amount, i)
    return None


def _find_subset(documents: Side, cents: int, day: int) -> np.ndarray | None:
    """Find documents that sum to ``cents`` using a subset-sum table, adding the nearest first."""
    (indexes,) = ((documents.cents > 0) & (documents.cents < cents)).nonzero()
    if len(indexes) < 2:
        return None
    indexes = indexes[distance(documents.days[indexes], day).argsort(kind="stable")]
    amounts = documents.cents[indexes].tolist()
    max_subsets = max_candidate_subsets(cents)
    if not _can_add_up(_limit_candidate_amounts(amounts, cents, max_subsets), cents):
        return None
    remainders, steps = np.array([cents]), []
    for index, amount in zip(indexes, amounts):
        (parent_rows,) = (remainders >= amount).nonzero()
        if len(remainders) + len(parent_rows) > max_subsets:
            return None
        steps.append((index, len(remainders), parent_rows))
        new_remainders = remainders.take(parent_rows) - amount
        remainders = np.concatenate([remainders, new_remainders])
        if np.count_nonzero(new_remainders) < len(new_remainders):
            return _reconstruct_subset(steps, remainders.argmin())
    return None


def _limit_candidate_amounts(
    amounts: list[int], cents: int, max_subsets: float
) -> list[int]:
    """Truncate ``amounts``, keeping at least those the subset-sum table adds within ``max_subsets``.

    Packed counter i holds the number of subsets with a remainder of at least i steps. Amounts are
    rounded up to whole steps, so the count never includes a subset the table would not hold.
    """
    packed_counts = _PACKED_ONES
    for index, amount in enumerate(amounts):
        packed_counts += packed_counts >> _DIGIT_BITS * (amount * _STEPS // cents + 1)
        if packed_counts & _DIGIT_MASK > max_subsets:
            return amounts[:index]
    return amounts


def _can_add_up(amounts: list[int], cents: int) -> bool:
    """Return False only if no subset of ``amounts`` sums to ``cents``.

    Uses meet-in-the-middle: subset sums of the smallest amounts are compared with the remainders
    left by subsets of the others, so two short arrays replace their Cartesian product.
    """
    if sum(amounts) < cents:
        return False
    sorted_amounts = np.array(sorted(amounts))
    split_index = min(len(amounts) // 2 + 1, _SUBSET_BATCH_SIZE)
    remainders = None
    for batch_start in reversed(range(split_index, len(amounts), _SUBSET_BATCH_SIZE)):
        sums = _subset_sums(
            sorted_amounts[batch_start : batch_start + _SUBSET_BATCH_SIZE]
        )
        if remainders is None:
            remainders = cents - sums
        elif len(remainders) * len(sums) > _MAX_PAIRS:
            return True
        else:
            remainders = remainders[:, None] - sums[sums <= cents]
        remainders = remainders[remainders >= 0]
    if remainders is None:
        return True
    sums = _subset_sums(sorted_amounts[:split_index])
    sums.sort()
    remainders.sort()
    return (
        np.count_nonzero(
            sums.take(sums.searchsorted(remainders), mode="clip") == remainders
        )
        > 0
    )


def _subset_sums(amounts: np.ndarray) -> np.ndarray:
    return _SUBSET_MASKS[len(amounts)].dot(amounts)


def _reconstruct_subset(
    steps: list[tuple[int, int, np.ndarray]], row: int
) -> np.ndarray:
    """Backtrack from a ``row`` of the subset-sum table to recover its document indexes.

    Each step records the document added, the first row it created and the rows it extended.
    """
    document_indexes = []
    for index, first_row, parent_rows in reversed(steps):
        if row >= first_row:
            document_indexes.append(index)
            row = parent_rows[row - first_row]
    return np.array(document_indexes)
