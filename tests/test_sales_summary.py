"""The daily sales summary over lines with missing ids and values, and lines sent repeatedly."""

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from orderlake.plans import sales
from orderlake.schemas import ENVELOPE

START = datetime(2026, 3, 13, 12, tzinfo=timezone.utc)


def stored(spark, folder, lines):
    """A wide topic of made-up paid lines: detail, order, user, category, city, units, hours after the start."""
    rows = []
    for i, (detail, order, user, category, city, units, hours) in enumerate(lines):
        message = {"orderId": order, "userId": user, "orderStatus": 2, "detailId": detail, "productNum": units, "detailAmount": 1.5,
                   "userLevel": 1, "userCity": city, "category": category, "brand": "b"}
        envelope = {"value": json.dumps({k: v for k, v in message.items() if v is not None}), "partition": 0, "offset": i, "timestamp": START + timedelta(hours=hours)}
        rows.append(tuple(envelope[name] for name in ENVELOPE.names))
    spark.createDataFrame(rows, ENVELOPE).write.parquet(str(folder / "wide_msgs.parquet"))
    return str(folder)


def test_orders_and_buyers_count_once_for_each_value(spark, tmp_path):
    base = stored(spark, tmp_path, [
        ("d1", "o1", "u1", "Books", "X", 2, 0), ("d2", "o1", "u1", "Books", "X", None, 0), ("d3", "o1", "u2", "books", "Y", 1, 0),
        ("d4", None, "u1", None, "X", 1, 0), ("d5", "o2", None, "Books", None, 3, 0),
        ("d1", "o9", "u9", "Toys", "Z", 9, 20), ("d6", "o1", "u1", "Toys", "X", None, 20)])
    got = {(r.day, r.dimension, r.value): tuple(r)[3:] for r in sales.daily_sales_summary(spark, base).collect()}
    first, second = date(2026, 3, 13), date(2026, 3, 14)
    amount = lambda n: n * Decimal("1.50")
    assert got == {
        **{(first, *key): (5, 2, 2, 7, amount(5)) for key in (("all", "all"), ("brand", "b"), ("user_level", "1"))},
        (first, "category", "Books"): (3, 2, 1, 5, amount(3)), (first, "category", "books"): (1, 1, 1, 1, amount(1)),
        (first, "city", "X"): (3, 1, 1, 3, amount(3)), (first, "city", "Y"): (1, 1, 1, 1, amount(1)),
        **{(second, *key): (1, 1, 1, 0, amount(1)) for key in (("all", "all"), ("brand", "b"), ("user_level", "1"), ("category", "Toys"), ("city", "X"))},
    }


def test_ids_do_not_move_once_for_each_dimension(spark, tmp_path, capsys):
    sales.daily_sales_summary(spark, stored(spark, tmp_path, [("d1", "o1", "u1", "Books", "X", 2, 0)])).explain()
    plan = capsys.readouterr().out
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert moved and "Expand" not in plan
    assert not any("value#" in line and ("order_id#" in line or "user_id#" in line) for line in moved)
