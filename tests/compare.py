"""Normalizing and comparing result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(value):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, Decimal):
        return Decimal(value).normalize() if value == value.to_integral_value() else value.normalize()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def _sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False, label: str = ""):
    a = normalize(spark_rows)
    b = normalize(duck_rows)
    if not ordered:
        a = sorted(a, key=_sort_key)
        b = sorted(b, key=_sort_key)
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(
            f"{label}: {len(a)} spark rows vs {len(b)} reference rows\n"
            f"only in spark: {only_a}\nonly in reference: {only_b}"
        )
