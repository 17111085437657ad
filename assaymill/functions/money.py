"""Exact decimal arithmetic for amounts and rates. Monetary values never use floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    raise_error,
    try_divide,
    when,
)

from assaymill.functions.reuse import reusable

MONEY_TYPE = "decimal(18,2)"
PERCENT_TYPE = "decimal(5,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


@reusable
def line_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """Multiply quantity by unit price. Overflow fails the run instead of returning null."""
    amount = _to_column(quantity) * _to_column(unit_price)
    overflow = raise_error(
        concat(lit(f"line amount does not fit {MONEY_TYPE}: "), amount)
    )
    return coalesce(amount.try_cast(MONEY_TYPE), when(isnotnull(amount), overflow))


@reusable
def total(value: Column | str, where: Column | str | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``; 0 if there are none."""
    filtered = value if where is None else when(_to_column(where), _to_column(value))
    return coalesce(F.sum(filtered), lit(0))


@reusable
def money_total(amount: Column | str, where: Column | str | None = None) -> Column:
    """Aggregate with ``total`` and cast the result to ``MONEY_TYPE``."""
    return total(amount, where).cast(MONEY_TYPE)


@reusable
def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide and round half up to two decimal places; null if the denominator is zero."""
    # This operand precision gives the quotient a scale of 16. Wider operands would reduce it to 6,
    # and double rounding can be off by a cent.
    num, denom = (
        _to_column(value).cast("decimal(22,2)") for value in (numerator, denominator)
    )
    return F.round(try_divide(num, denom), 2).cast(MONEY_TYPE)


def percentage(part: Column | str, whole: Column | str) -> Column:
    """Return ``part`` as a percentage of ``whole`` to two decimals; null if ``whole`` is zero."""
    return ratio(_to_column(part) * 100, whole).cast(PERCENT_TYPE)
