"""Exact money arithmetic on decimal columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schemas import MONEY


def money_from_text(text: Column) -> Column:
    """Parse a JSON number or numeric string to cents, rounding half-up.

    Float noise such as ``1475.4599999999998`` becomes ``1475.46``; text that is
    not a number, or too large for the money type, gives NULL.
    """
    return F.round(text.try_cast("decimal(38,18)"), 2).try_cast(MONEY)


def int_from_text(text: Column) -> Column:
    """Parse a JSON integer or an integral numeric string; anything else is NULL."""
    as_decimal = text.try_cast("decimal(38,18)")
    return F.when(as_decimal == F.floor(as_decimal), as_decimal.try_cast("int"))


def truncated_ratio(total: Column, count: Column) -> Column:
    """``total / count`` truncated toward zero to cents; NULL when count is 0.

    Stored averages are truncated, not rounded: 200.00 over 3 gives 66.66.
    """
    whole_cents = F.when(count != 0, F.call_function("div", total * 100, count))
    return (whole_cents.cast("decimal(38,0)") / 100).cast(MONEY)


def growth_percent(current: Column, previous: Column) -> Column:
    """``(current - previous) / previous * 100`` rounded half-up to 2 decimals; NULL when previous is 0 or NULL.

    The quotient is rounded once, in whole hundredths of a percent.
    """
    current, previous = current.cast("decimal(28,2)"), previous.cast("decimal(28,2)")
    change = current - previous
    hundredths = F.call_function("div", F.abs(change) * 20000 + F.abs(previous), F.abs(previous) * 2)
    signed = F.when((change < 0) != (previous < 0), -hundredths).otherwise(hundredths)
    return F.when(previous != 0, signed / 100.0).cast("double")


def money_sum(col: Column) -> Column:
    """Exact decimal sum at cents."""
    return F.sum(col).cast(MONEY)
