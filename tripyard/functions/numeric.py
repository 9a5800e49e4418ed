"""Decimal conversions and exact means.

Money is decimal(10,2).  Doubles become decimals rounded half away from
zero; a value that does not fit fails the job rather than turning into a
null.  Means of decimals are computed as one exact division of a wide sum by
a count, rounded once, because ``avg`` on decimals rounds to six places
first and then rounds again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def checked_decimal(value: Column, precision: int, scale: int, label: str) -> Column:
    """Round a double half away from zero to ``scale`` and fail loudly on overflow; NaN is treated as missing.

    The guard keeps the failure when a session runs with ANSI mode off, where a plain
    cast would quietly return null.  The expression is kept short: a trip has eleven
    amounts, and the JVM doesn't compile a method of more than 8,000 bytes.
    """
    overflow = F.raise_error(F.concat(F.lit(f"{label} does not fit decimal({precision},{scale}): "), value.cast("string")))
    # Neither null nor NaN is at most infinity.
    return F.coalesce(value.try_cast(T.DecimalType(precision, scale)), F.when(value <= F.lit(float("inf")), overflow))


def double_to_money(col: Column | str, label: str | None = None) -> Column:
    """A double amount as decimal(10,2); NaN is treated as missing."""
    return checked_decimal(_c(col), 10, 2, label or (col if isinstance(col, str) else "amount"))


def double_to_whole(col: Column | str) -> Column:
    """A double code or count as a long, rounded half away from zero.

    Plain double arithmetic (sign × floor(|x| + 0.5)) instead of a decimal
    round trip: whole-number inputs come out exactly and it costs a few
    floating-point operations per row.
    """
    c = _c(col)
    return F.when(~F.isnan(c), (F.signum(c) * F.floor(F.abs(c) + F.lit(0.5))).cast("long"))


def exact_mean(col: Column | str, places: int, integral: bool = False) -> Column:
    """Mean of the non-null values, exact, rounded once half away from zero.

    ``integral`` marks long input, whose sum is widened to a decimal before
    the division so the quotient keeps 18 exact places.
    """
    c = _c(col)
    total = F.sum(c)
    if integral:
        total = total.cast(T.DecimalType(20, 0))
    return finish_mean(total, F.count(c), places)


def finish_mean(total: Column, count: Column, places: int) -> Column:
    """Round ``total / count`` once; null when the count is zero."""
    quotient = F.when(count > 0, total / count)
    return F.round(quotient, places).cast(T.DecimalType(38, places))


def revenue_sum(col: Column | str = "total_amount") -> Column:
    """Sum of money as decimal(38,2)."""
    return F.sum(_c(col)).cast(T.DecimalType(38, 2))


def decimal_units(col: Column | str, scale: int = 2) -> Column:
    """A decimal with ``scale`` places as a long count of its smallest unit (cents)."""
    return (_c(col) * F.lit(10 ** scale)).cast("long")


def rounded_ratio(numerator: Column, denominator: Column, precision: int, scale: int, label: str) -> Column:
    """``numerator / denominator`` of longs, rounded half away from zero to a whole
    number of units of 10**-scale, as decimal(precision, scale).

    The numerator must already be expressed in those units.  The quotient is
    floored with ``pmod`` on longs, so it is exact; no wide decimal division
    runs per row.  Null when the denominator is not positive.  A result that
    does not fit fails the job.
    """
    positive = F.when(denominator > 0, denominator)  # null, never zero, when not positive
    twice = F.abs(numerator) * 2 + positive
    den = positive * 2
    units = ((twice - F.pmod(twice, den)) / den).cast("long") * F.signum(numerator).cast("long")
    limit = 10 ** precision
    checked = (F.when(F.abs(units) >= F.lit(limit),
                      F.raise_error(F.concat(F.lit(f"{label} does not fit decimal({precision},{scale}): "),
                                             units.cast("string"))))
               .otherwise(units))
    return (checked.cast(T.DecimalType(18, 0)) / F.lit(10 ** scale)).cast(T.DecimalType(precision, scale))
