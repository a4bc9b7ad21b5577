"""Validation rules for headers, lines and wide rows.

NULL fails every test, and text is never trimmed: a single space is a
present value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.timecols import is_strict_datetime_text
from orderlake.schemas import STATUS_PAID

MAX_ORDER_AMOUNT = 99999


def _present(name: str) -> Column:
    return F.coalesce(F.length(F.col(name)) > 0, F.lit(False))


def _positive(name: str) -> Column:
    return F.coalesce(F.col(name) > 0, F.lit(False))


def order_rule(strict_time: bool = False) -> Column:
    """True for headers with order_id, user_id and create_time present, status 1
    to 3 and ``0 < total_amount < 99999``.

    ``create_time`` is not parsed unless ``strict_time``, which also requires an
    existing ``yyyy-MM-dd HH:mm:ss`` instant.
    """
    rule = (
        _present("order_id")
        & _present("user_id")
        & _present("create_time")
        & F.coalesce(F.col("order_status").between(1, 3), F.lit(False))
        & F.coalesce((F.col("total_amount") > 0) & (F.col("total_amount") < MAX_ORDER_AMOUNT), F.lit(False))
    )
    if strict_time:
        rule = rule & is_strict_datetime_text(F.col("create_time"))
    return rule


def valid_orders(headers: DataFrame, strict_time: bool = False) -> DataFrame:
    """Keep headers that pass :func:`order_rule`."""
    return headers.where(order_rule(strict_time))


def line_rule() -> Column:
    """True for lines with detail_id, order_id and product_id present and
    positive quantity, price and amount.  There is no upper bound and no check
    that the amount equals price times quantity."""
    return (
        _present("detail_id")
        & _present("order_id")
        & _present("product_id")
        & _positive("product_num")
        & _positive("product_price")
        & _positive("detail_amount")
    )


def valid_order_lines(lines: DataFrame) -> DataFrame:
    """Keep lines that pass :func:`line_rule`."""
    return lines.where(line_rule())


def paid_lines(wide: DataFrame) -> DataFrame:
    """Keep wide lines of paid orders (status exactly 2); every metric counts only these."""
    return wide.where(F.coalesce(F.col("order_status") == STATUS_PAID, F.lit(False)))
