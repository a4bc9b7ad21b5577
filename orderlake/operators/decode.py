"""Decoding topic messages into typed rows, and encoding wide rows back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.messages import decode_messages, encode_messages
from orderlake.schemas import LINE_FIELDS, ORDER_FIELDS, WIDE_FIELDS


def decode_orders(raw: DataFrame) -> DataFrame:
    """Order headers: order_id, user_id, order_status, total_amount, create_time,
    pay_time, event_ts, partition, offset.  Undecodable messages are dropped."""
    return decode_messages(raw, ORDER_FIELDS)


def decode_order_lines(raw: DataFrame) -> DataFrame:
    """Order lines: detail_id, order_id, product_id, product_num, product_price,
    detail_amount, event_ts, partition, offset."""
    return decode_messages(raw, LINE_FIELDS)


def decode_wide(raw: DataFrame) -> DataFrame:
    """Wide order lines: the 15 wide fields and event_ts."""
    return decode_messages(raw, WIDE_FIELDS, keep_envelope=False)


def encode_wide(wide: DataFrame) -> DataFrame:
    """One camelCase JSON message per wide row, with its event time.

    Decoding ``value`` with :func:`decode_wide` gives back the 15 fields.
    """
    return wide.select(encode_messages(wide, WIDE_FIELDS).alias("value"), F.col("event_ts"))
