"""Data-skipping filters that let a scan prune files with no rows matching a join."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, month, pmod, when, year

from duebook.operators.joins import all_of, any_of

MAX_RANGES = 32

# Storing documents in this order maximizes data skipping with ``since``.
SKIPPING_ORDER = ("transaction_date", "account_id")


def covering(
    wanted: DataFrame, group: Column, bounds: Mapping[str, tuple[str, str | None]]
) -> Column:
    """Build a literal range predicate matching a superset of the rows requested by ``wanted``.

    ``bounds`` maps each filtered column to the columns of ``wanted`` that hold its lower and upper
    bound; null or missing means unbounded. Rows of ``wanted`` with the same integer ``group`` share
    a range, so an outlier widens only that range. A join is still needed to select the exact rows.
    """

    def aggregate_bound(aggregate: Callable[[str], Column], name: str) -> Column:
        return when(every(col(name).isNotNull()), aggregate(name)).cast("string")

    bound_specs = [
        (col(column), name, aggregate)
        for column, names in bounds.items()
        for name, aggregate in zip(names, (F.min, F.max))
        if name
    ]
    ranges = wanted.groupBy(pmod(group, lit(MAX_RANGES))).agg(
        *(aggregate_bound(aggregate, name) for _, name, aggregate in bound_specs)
    )

    def build_range_predicate(values: tuple) -> Column:
        predicates = [lit(True)]
        for (column, name, aggregate), value in zip(bound_specs, values):
            if value is not None:
                bound = lit(value).cast(wanted.schema[name].dataType)
                predicates.append(
                    column >= bound if aggregate is F.min else column <= bound
                )
        return all_of(predicates)

    return any_of(
        [lit(False), *(build_range_predicate(row[1:]) for row in ranges.collect())]
    )


def since(wanted: DataFrame, horizon_col: str) -> Column:
    """Build a filter covering each account's documents from ``horizon_col`` on, or all if null."""
    month_index = year(horizon_col) * 12 + month(horizon_col)
    bounds = {
        "transaction_date": (horizon_col, None),
        "account_id": ("account_id", "account_id"),
    }
    return covering(wanted, month_index, bounds)
