"""Exact running totals over ordered groups of any size.

A window function sends each group to one task, which is the best plan until the data is skewed,
e.g. when one customer holds a third of the table. ``SkewAwareGroups`` first looks for oversized
groups in a small sample. If there are none, it uses a plain window. Otherwise it

1. picks cut points in the sort order of each oversized group, splitting it into even slices;
2. aggregates each slice and derives every slice's starting value from these partial aggregates;
3. runs the window per group and slice, and merges in the starting value.

Rows that tie with a cut point form their own slice. They share one running total, already computed
in step 2, so any number of tied rows can be distributed across tasks. In both cases the rows are
shuffled once, and sampling affects only how the work is distributed, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    from_json,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from duebook.operators.joins import skew_join, stack
from duebook.session import fits_one_task, rows_per_task, get_shuffle_partitions
from duebook.sources.workspace import materialize

# Rows to sample per task when estimating group sizes, and per slice when picking cut points.
SAMPLES_PER_TASK = 128
SAMPLES_PER_SLICE = 32

# Up to this multiple of the mean shuffle partition size, a straggler costs less than slicing.
MAX_SKEW_FACTOR = 1.5

# Slices are hash-partitioned, so having several per task balances the load.
SLICES_PER_TASK = 8

# Caps the number of oversized groups and cut points, which bounds all collected or broadcast data.
MAX_SLICES = 16_384


class WindowFrame(Enum):
    """The rows of a group that a measure covers, relative to the current row."""

    THROUGH = auto()
    BEFORE = auto()
    GROUP = auto()

    def frame(self, window: WindowSpec) -> WindowSpec:
        if self is WindowFrame.THROUGH:
            return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        end = -1 if self is WindowFrame.BEFORE else Window.unboundedFollowing
        return window.rowsBetween(Window.unboundedPreceding, end)


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate whose partial results can be merged. Nulls are ignored."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    reach: WindowFrame


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def running_sum(value: Column | str) -> WindowAggregate:
    """Sum up to and including the current row and its ties."""
    return WindowAggregate(value, F.sum, _null_safe_add, WindowFrame.THROUGH)


def running_count() -> WindowAggregate:
    """Count up to and including the current row and its ties; the row number if there are none."""
    return running_sum(lit(1))


def running_min(value: Column | str) -> WindowAggregate:
    """Take the minimum up to and including the current row and its ties."""
    return WindowAggregate(value, F.min, least, WindowFrame.THROUGH)


def preceding_max(value: Column | str) -> WindowAggregate:
    """Take the maximum over all preceding rows. The sort order must have no ties."""
    return WindowAggregate(value, F.max, greatest, WindowFrame.BEFORE)


def group_sum(value: Column | str) -> WindowAggregate:
    """Sum over the current row's entire group."""
    return WindowAggregate(value, F.sum, _null_safe_add, WindowFrame.GROUP)


@dataclass(frozen=True)
class SkewAwareGroups:
    """A grouping that tracks which groups are too large for one task.

    ``row_id`` names a unique or nearly unique column. Samples and salts are hashes of it, so they
    stay deterministic when a task is retried after an executor is lost.
    ``oversized`` maps the key hash of each oversized group to its estimated row count.
    """

    keys: tuple[str, ...]
    row_id: str
    oversized: Mapping[int, float] = field(default_factory=dict)

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], row_id: str) -> SkewAwareGroups:
        """Estimate group sizes in ``rows``. The result is reusable for data with similar sizes."""
        oversized = (
            {} if fits_one_task(rows) else _find_skewed_groups(rows, keys, row_id)
        )
        return cls(tuple(keys), row_id, oversized)

    @classmethod
    def single(cls, rows: DataFrame, row_id: str) -> SkewAwareGroups:
        """Treat all ``rows`` as one group, for global ranks and totals."""
        return cls((), row_id, {0: rows.count()})

    def is_oversized(self, *columns: str) -> Column:
        """True where the keys, or ``columns`` if given, identify an oversized group."""
        if not self.keys:
            return lit(True)
        return xxhash64(*(columns or self.keys)).isin(list(self.oversized))

    def ordinary(self) -> SkewAwareGroups:
        """Return the grouping for data that excludes the oversized groups."""
        return SkewAwareGroups(self.keys, self.row_id)

    def staged(self, rows: DataFrame) -> DataFrame:
        """Return ``rows``, materialized if ``accumulate`` will read them more than once.

        Use it for inputs that need a shuffle to compute; a plain scan is cheaper to repeat.
        """
        return materialize(rows) if self.oversized else rows

    def apart(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame, SkewAwareGroups], DataFrame],
    ) -> DataFrame:
        """Apply a multi-pass ``transform`` separately to the ordinary and the oversized groups.

        Ordinary groups then share a single shuffle; only oversized ones are staged between passes.
        """
        if not self.oversized:
            return transform(rows, self)
        is_oversized = self.is_oversized()
        ordinary_result = transform(rows.filter(~is_oversized), self.ordinary())
        return stack(ordinary_result, transform(rows.filter(is_oversized), self))

    def accumulate(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        *,
        descending: bool = False,
        **measures: WindowAggregate,
    ) -> DataFrame:
        """Add one column per measure, computed over each group sorted by ``order_by``.

        Nulls sort first when ascending and last when descending.
        """
        direction = desc if descending else asc
        window = Window.orderBy(*map(direction, order_by))
        if not self.oversized:
            return rows.withColumns(
                _build_window_columns(window.partitionBy(*self.keys), measures)
            )

        sliced = self._slice(rows, order_by)
        start_values = materialize(self._slice_starts(sliced, direction, measures))
        # A leading hash column also speeds up the sort, which uses the first column as its prefix.
        salt = xxhash64(*self.keys, "_slice", when(_is_tie_slice(), col(self.row_id)))
        partial_results = sliced.withColumn("_salt", salt).withColumns(
            _build_window_columns(
                window.partitionBy("_salt", *self.keys, "_slice"), measures
            )
        )
        return (
            skew_join(
                partial_results, broadcast(start_values), [*self.keys, "_slice"], "left"
            )
            .withColumns(
                {
                    name: _merge_slice_result(name, measure)
                    for name, measure in measures.items()
                }
            )
            .drop("_slice", "_salt", "_start")
        )

    def _slice(self, rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Assign slice numbers in sort order: even between cut points, odd on a cut point."""
        position = col("_position")
        cuts_below = col("_cuts_below")
        is_oversized = self.is_oversized()
        positioned = rows.withColumn(
            "_position", when(is_oversized, struct(*self.keys, *order_by))
        )
        cut_points, cut_count = self._cut_points(positioned.filter(is_oversized))
        positioned = positioned.withColumns(
            {"_cuts": cut_points, "_cuts_below": when(position.isNotNull(), 0)}
        )
        # Binary search with one projection per step, since a lambda function would not use codegen.
        for power in reversed(range(cut_count.bit_length())):
            step = when(
                get("_cuts", cuts_below + (2**power - 1)) < position, 2**power
            ).otherwise(0)
            positioned = positioned.withColumn("_cuts_below", cuts_below + step)
        is_cut_point = get("_cuts", cuts_below).eqNullSafe(position)
        return positioned.select(
            *rows.columns, (cuts_below * 2 + is_cut_point.cast("int")).alias("_slice")
        )

    def _cut_points(self, positioned: DataFrame) -> tuple[Column, int]:
        """Return evenly spaced cut points as a sorted array literal, along with their count."""
        spark = positioned.sparkSession
        row_count = max(sum(self.oversized.values()), 1)
        num_tasks = min(
            get_shuffle_partitions(spark), math.ceil(row_count / rows_per_task(spark))
        )
        num_slices = min(SLICES_PER_TASK * num_tasks, MAX_SLICES)
        fraction = SAMPLES_PER_SLICE * num_slices / row_count
        sample = positioned.filter(_sample_predicate(self.row_id, fraction)).agg(
            sort_array(collect_list("_position")).alias("positions")
        )
        stride = ceil(F.size("positions") / num_slices)
        cut_points = F.filter("positions", lambda _, index: index % stride == 0)
        cuts_json, cut_count = sample.select(
            to_json(cut_points), F.size(cut_points)
        ).first()
        array_type = ArrayType(positioned.schema["_position"].dataType)
        return sort_array(from_json(lit(cuts_json), array_type)), cut_count

    def _slice_starts(
        self,
        sliced: DataFrame,
        direction: Callable[[str], Column],
        measures: Mapping[str, WindowAggregate],
    ) -> DataFrame:
        """Return one row per slice of an oversized group, with its cross-slice starting values."""
        slice_totals = (
            sliced.filter(self.is_oversized())
            .groupBy(*self.keys, "_slice")
            .agg(
                *(
                    measure.aggregate(measure.value).alias(name)
                    for name, measure in measures.items()
                )
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(direction("_slice"))

        def build_start_value(name: str, measure: WindowAggregate) -> Column:
            final = measure.aggregate(name).over(measure.reach.frame(window))
            preceding = measure.aggregate(name).over(WindowFrame.BEFORE.frame(window))
            return (
                when(_is_constant_in_slice(measure), final)
                .otherwise(preceding)
                .alias(name)
            )

        start_values = struct(
            *(build_start_value(name, measure) for name, measure in measures.items())
        )
        return slice_totals.select(*self.keys, "_slice", start_values.alias("_start"))


def _find_skewed_groups(
    rows: DataFrame, keys: Sequence[str], row_id: str
) -> dict[int, float]:
    """Return the estimated row count, by key hash, of each group that would cause a straggler.

    Such a group exceeds both the per-task row limit and ``MAX_SKEW_FACTOR`` times the mean
    partition size. The rollup's grand total row provides the overall row count.
    """
    row_limit = rows_per_task(rows.sparkSession)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    fraction = min(1.0, SAMPLES_PER_TASK / row_limit)
    sizes = dict(
        rows.filter(_sample_predicate(row_id, fraction))
        .select(xxhash64(*keys).alias("group"))
        .rollup("group")
        .agg((count("*") / fraction).alias("size"))
        .filter(col("size") > row_limit)
        .orderBy(desc("size"), "group")
        .limit(min(num_partitions, MAX_SLICES))
        .collect()
    )
    skew_threshold = MAX_SKEW_FACTOR * sizes.pop(None, 0) / num_partitions
    return {group: size for group, size in sizes.items() if size > skew_threshold}


def _sample_predicate(row_id: str, fraction: float) -> Column:
    """Build a deterministic sampling filter. Unlike ``DataFrame.sample``, it pushes below joins."""
    return xxhash64(row_id) / 2.0**64 + 0.5 <= fraction


def _build_window_columns(
    window: WindowSpec, measures: Mapping[str, WindowAggregate]
) -> dict[str, Column]:
    return {
        name: measure.aggregate(measure.value).over(measure.reach.frame(window))
        for name, measure in measures.items()
    }


def _is_tie_slice() -> Column:
    return col("_slice").bitwiseAND(1) == 1


def _is_constant_in_slice(measure: WindowAggregate) -> Column:
    """True where all rows of a slice share one result, derivable from the slice totals alone."""
    return lit(True) if measure.reach is WindowFrame.GROUP else _is_tie_slice()


def _merge_slice_result(name: str, measure: WindowAggregate) -> Column:
    start_value = col("_start")[name]
    partial_result = col(name)
    is_final = col("_start").isNotNull() & _is_constant_in_slice(measure)
    return when(is_final, start_value).otherwise(
        measure.merge(start_value, partial_result)
    )
