"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000


def floor_div(value: Column, step: int) -> Column:
    """Integer floor of ``value / step`` for a long column, exact for any sign."""
    return F.call_function("div", value - F.pmod(value, F.lit(step)), F.lit(step))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), 86_400 * _MICROS_PER_SECOND).cast("int"))


def utc_day_key(ts: Column) -> Column:
    """The UTC day of a timestamp as an int ``yyyyMMdd``; used as partition value."""
    return F.date_format(utc_date(ts), "yyyyMMdd").cast("int")


def floor_to(ts: Column, seconds: int) -> Column:
    """Truncate a timestamp to an epoch-aligned multiple of ``seconds``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * _MICROS_PER_SECOND)))


def timestamp_literal(value) -> Column:
    """A timestamp literal: a Column as is, or text/datetime read as a UTC instant."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), _MICROS_PER_SECOND)


def is_strict_datetime_text(text: Column) -> Column:
    """True when ``text`` is exactly ``yyyy-MM-dd HH:mm:ss`` naming a real instant."""
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.coalesce(shaped & parsed.isNotNull(), F.lit(False))
