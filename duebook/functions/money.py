"""Exact monetary arithmetic. Amounts stay decimal; only ratios and rates become doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def or_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def as_total(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used for all computed totals."""
    return _to_column(amount).cast(TOTAL)


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum ``amount`` over rows matching ``condition``, returning 0 instead of null."""
    filtered_amount = (
        amount if condition is None else when(condition, _to_column(amount))
    )
    return as_total(or_zero(F.sum(filtered_amount)))


def net_debit() -> Column:
    """Return ``amount_debit`` minus ``amount_credit``, treating nulls as 0."""
    return or_zero("amount_debit") - or_zero("amount_credit")


def clamp(amount: Column, upper_bound: Column | str) -> Column:
    """Clamp an amount between 0 and ``upper_bound``."""
    return greatest(least(amount, upper_bound), lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles to avoid decimal scale loss. Return null if ``denominator`` is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def floor_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient rounded down to an integer. ``divisor`` must be positive."""
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def parse_amount(text: Column) -> Column:
    """Parse ``text`` as a plain decimal amount, returning null if it is malformed or too large."""
    return when(text.rlike(r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"), text.try_cast(AMOUNT))
