"""Operators on small rows built here, including odd ones, against hand-worked or brute-force results.

All names, ids, cities and messages in these rows are made up for the tests.
"""

import datetime as dt
import json
import random
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.decode import decode_order_lines, decode_orders, decode_wide, encode_wide
from orderlake.operators.dedup import keep_first_within
from orderlake.operators.enrich import dimension_misses, enrich_product, enrich_user
from orderlake.operators.interval_join import lines_with_header, order_line_interval_join
from orderlake.operators.metrics import (
    brand_top,
    category_top,
    city_metrics,
    time_window_metrics,
    user_level_metrics,
)
from orderlake.operators.validate import paid_lines, valid_order_lines, valid_orders
from orderlake.schemas import ENVELOPE

T0 = dt.datetime(2026, 3, 12, 12, 0, 0, tzinfo=dt.timezone.utc)


def envelope(spark, values, start=T0, step_seconds=1):
    rows = [(v, 0, i, start + dt.timedelta(seconds=i * step_seconds)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


def header(order_id="O1", user_id="U1", status=2, amount=100.0, create="2026-03-12 12:00:00", **extra):
    msg = {"orderId": order_id, "userId": user_id, "orderStatus": status, "totalAmount": amount, "createTime": create}
    msg.update(extra)
    return json.dumps({k: v for k, v in msg.items() if v is not None}, ensure_ascii=False)


def test_decode_drops_what_is_not_a_json_object(spark):
    values = [
        '{"orderId":"A","orderStatus":2,"totalAmount":1475.4599999999998,"createTime":"x"}',
        '{"orderId":"B","orderStatus":"2","totalAmount":"159.90","channel":"app"}',
        "{}",
        "null",
        "",
        None,
        "not json",
        '{"orderId":"C","orderSta',
        "[1, 2]",
        '"text"',
        '{"orderid":"lower","orderStatus":true,"totalAmount":"abc"}',
    ]
    got = decode_orders(envelope(spark, values)).orderBy("offset").collect()
    assert [r.offset for r in got] == [0, 1, 2, 10]
    a, b, empty, lower = got
    assert (a.order_id, a.order_status, a.total_amount) == ("A", 2, Decimal("1475.46"))
    assert (b.order_id, b.order_status, b.total_amount) == ("B", 2, Decimal("159.90"))
    assert all(getattr(empty, c) is None for c in ("order_id", "user_id", "order_status", "total_amount"))
    assert (lower.order_id, lower.order_status, lower.total_amount) == (None, None, None)
    assert a.event_ts == T0.replace(tzinfo=None)


def test_decode_lines_and_wide_keep_text_exactly(spark):
    line = '{"detailId":"D1","orderId":"O1","productId":"P1","productNum":"3","productPrice":33.333,"detailAmount":99.999}'
    got = decode_order_lines(envelope(spark, [line])).first()
    assert (got.product_num, got.product_price, got.detail_amount) == (3, Decimal("33.33"), Decimal("100.00"))
    wide = json.dumps({"orderId": "O1", "userName": "许红强", "brand": "Levi's", "productName": 'A "quoted" 名字'},
                      ensure_ascii=False)
    row = decode_wide(envelope(spark, [wide])).first()
    assert (row.user_name, row.brand, row.product_name) == ("许红强", "Levi's", 'A "quoted" 名字')


def test_encode_then_decode_gives_back_the_fields(spark):
    values = [
        json.dumps({"orderId": "O1", "userId": "U1", "orderStatus": 2, "createTime": "2026-03-12 12:00:00",
                    "detailId": "D1", "productId": "P1", "productNum": 2, "productPrice": 159.9,
                    "detailAmount": 319.8, "userName": "许红强", "userLevel": 3, "userCity": "São Veridia",
                    "productName": 'Tamsin 12" edition', "category": "数码配件", "brand": "Levi's"},
                   ensure_ascii=False),
        json.dumps({"orderId": "O2", "brand": "A&B+C"}),
    ]
    wide = decode_wide(envelope(spark, values))
    encoded = encode_wide(wide)
    assert "orderStatus" not in encoded.collect()[1].value
    back = decode_wide(encoded.select("value", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                                      F.col("event_ts").alias("timestamp")))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, wide.collect()))


def test_header_rules(spark):
    values = [
        header("O1", amount=0),
        header("O2", amount=0.01),
        header("O3", amount=99998.99),
        header("O4", amount=99999),
        header("", amount=5),
        header(" ", amount=5),
        header("O7", status=9),
        header("O8", create="2026/03/12"),
        header("O9", user_id=None),
        header("O10", create="2026-02-30 10:00:00"),
        header("O11", create="2026-03-12 24:00:00"),
        header("O12", create="2026-03-12 10:00:00 extra"),
        "{}",
    ]
    decoded = decode_orders(envelope(spark, values))
    kept = {r.order_id for r in valid_orders(decoded).collect()}
    assert kept == {"O2", "O3", " ", "O8", "O10", "O11", "O12"}
    strict = {r.order_id for r in valid_orders(decoded, strict_time=True).collect()}
    assert strict == {"O2", "O3", " "}


def test_line_rules(spark):
    def line(d, p="P1", num=1, price=10, amount=10):
        return json.dumps({"detailId": d, "orderId": "O1", "productId": p, "productNum": num,
                           "productPrice": price, "detailAmount": amount})

    values = [line("D1"), line("D2", p=None), line("D3", num=0, amount=0), line("D4", price=-100, amount=-100),
              line(""), line("D6", num=5, price=1, amount=999999)]
    kept = {r.detail_id for r in valid_order_lines(decode_order_lines(envelope(spark, values))).collect()}
    assert kept == {"D1", "D6"}


def _dedup_input(spark, rows):
    schema = T.StructType([
        T.StructField("k", T.StringType()), T.StructField("event_ts", T.TimestampType()),
        T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    ])
    return spark.createDataFrame(rows, schema)


def brute_force_dedup(rows, ttl):
    out = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key_rows in by_key.values():
        last = None
        for r in sorted(key_rows, key=lambda r: (r[1], r[2], r[3])):
            if last is None or (r[1] - last).total_seconds() >= ttl:
                out.append(r)
                last = r[1]
    return sorted(out)


def test_dedup_remembers_one_hour_after_the_kept_row(spark):
    rows = [("K", T0 + dt.timedelta(seconds=s), 0, i) for i, s in enumerate([0, 1800, 3599, 3600, 4000, 7200])]
    got = keep_first_within(_dedup_input(spark, rows), "k").orderBy("event_ts").collect()
    assert [(r.event_ts - T0.replace(tzinfo=None)).total_seconds() for r in got] == [0, 3600, 7200]


def test_dedup_copies_at_one_instant_keep_the_first_offset(spark):
    rows = [("K", T0, 1, 5), ("K", T0, 0, 9), ("K", T0, 0, 7), ("K", T0 + dt.timedelta(seconds=3), 0, 1)]
    got = keep_first_within(_dedup_input(spark, rows), "k").collect()
    assert [(r.partition, r.offset) for r in got] == [(0, 7)]


def test_dedup_matches_brute_force_on_random_repeats(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        key = f"K{rng.randint(0, 25)}"
        if key == "K0":  # a dense hot key spanning many hours
            offset_s = rng.randint(0, 40_000)
        else:
            offset_s = rng.choice([0, 1, 3, 1800, 3599, 3600, 3601, 5400, 7200, 9000]) + rng.random()
        rows.append((key, T0 + dt.timedelta(seconds=offset_s), rng.randint(0, 2), i))
    rows += rows[:30]  # whole-row copies
    got = sorted(tuple(r) for r in keep_first_within(_dedup_input(spark, rows), "k").collect())
    want = [(k, ts.replace(tzinfo=None), p, o) for k, ts, p, o in brute_force_dedup(rows, 3600)]
    assert got == sorted(want)


def _headers(spark, rows):
    schema = "order_id string, user_id string, order_status int, create_time string, event_ts timestamp"
    return spark.createDataFrame(rows, schema)


def _lines(spark, rows):
    schema = ("detail_id string, order_id string, product_id string, product_num int, "
              "product_price decimal(18,2), detail_amount decimal(18,2), event_ts timestamp")
    return spark.createDataFrame(rows, schema)


def test_interval_join_bounds_are_inclusive(spark):
    h = _headers(spark, [("O1", "U1", 2, "c", T0)])
    offsets = [-6, -5, 0, 5, 6, 5.000001, -5.000001]
    lines = _lines(spark, [(f"D{i}", "O1", "P1", 1, Decimal(1), Decimal(1), T0 + dt.timedelta(seconds=s))
                           for i, s in enumerate(offsets)])
    got = order_line_interval_join(h, lines).collect()
    assert sorted(r.detail_id for r in got) == ["D1", "D2", "D3"]
    later = {r.detail_id: r.event_ts for r in got}
    assert later["D1"] == T0.replace(tzinfo=None)
    assert later["D3"] == (T0 + dt.timedelta(seconds=5)).replace(tzinfo=None)


def test_interval_join_matches_brute_force(spark):
    rng = random.Random(11)
    hs = [(f"O{rng.randint(0, 30)}", "U1", 2, "c", T0 + dt.timedelta(seconds=rng.uniform(0, 120)))
          for _ in range(60)]
    ls = [(f"D{i}", f"O{rng.randint(0, 30)}", "P1", 1, Decimal(1), Decimal(1),
           T0 + dt.timedelta(seconds=rng.uniform(-10, 130))) for i in range(300)]
    got = sorted((r.order_id, r.detail_id) for r in order_line_interval_join(_headers(spark, hs), _lines(spark, ls)).collect())
    want = sorted((h[0], ln[0]) for h in hs for ln in ls
                  if h[0] == ln[1] and -5 <= (ln[6] - h[4]).total_seconds() <= 5)
    assert got == want
    paired = {r.detail_id for r in lines_with_header(_headers(spark, hs), _lines(spark, ls)).collect()}
    assert paired == {d for _, d in want}


def test_lookups_drop_and_report_misses(spark):
    joined = spark.createDataFrame(
        [("O1", "U1", 2, "c", "D1", "P1", 1, Decimal(1), Decimal(1), T0),
         ("O1", "U1", 2, "c", "D2", "P9", 1, Decimal(1), Decimal(1), T0),
         ("O2", "u1", 2, "c", "D3", "P9", 1, Decimal(1), Decimal(1), T0)],
        "order_id string, user_id string, order_status int, create_time string, detail_id string, product_id string, "
        "product_num int, product_price decimal(18,2), detail_amount decimal(18,2), event_ts timestamp",
    )
    users = spark.createDataFrame([("U1", "名字", 3, T0, "Harrowmere ")],
                                  "user_id string, user_name string, user_level int, register_time timestamp, city string")
    products = spark.createDataFrame([("P1", "Thing", "Toys", "Levi's", Decimal("9.90"))],
                                     "product_id string, product_name string, category string, brand string, price decimal(10,2)")
    wide = enrich_product(enrich_user(joined, users), products).collect()
    assert [(r.detail_id, r.user_city, r.brand) for r in wide] == [("D1", "Harrowmere ", "Levi's")]
    misses = sorted(tuple(r) for r in dimension_misses(joined, users, products).collect())
    assert misses == [("product", "P9", 1), ("user", "u1", 1)]


def _wide(spark, rows):
    schema = ("event_ts timestamp, order_id string, user_id string, user_level int, user_city string, "
              "category string, brand string, product_num int, detail_amount decimal(18,2), order_status int")
    return spark.createDataFrame(rows, schema)


def _at(h, m, s=0):
    return dt.datetime(2026, 3, 12, h, m, s, tzinfo=dt.timezone.utc)


def test_worked_example(spark):
    wide = _wide(spark, [
        (_at(12, 0, 10), "O1", "U1", 3, "A", "Books", "X", 2, Decimal("100.00"), 2),
        (_at(12, 0, 10), "O1", "U1", 3, "A", "Toys", "Y", 1, Decimal("50.00"), 2),
        (_at(12, 1, 0), "O2", "U2", 3, "B", "Toys", "X", 4, Decimal("50.00"), 2),
        (_at(12, 2, 0), "O3", "U3", 1, "B", "Toys", "Y", 1, Decimal("999.00"), 3),
        (_at(12, 3, 0), "O4", "U4", None, None, None, None, None, Decimal("1.00"), None),
    ])
    paid = paid_lines(wide)
    tw = {(r.window_type, r.window_start.minute): r for r in time_window_metrics(paid).collect()}
    five = tw[("5min", 0)]
    assert (five.order_count, five.total_amount, five.avg_amount, five.max_amount) == (
        3, Decimal("200.00"), Decimal("66.66"), Decimal("100.00"))
    assert (tw[("1min", 0)].order_count, tw[("1min", 0)].avg_amount) == (2, Decimal("75.00"))
    assert (tw[("1min", 1)].order_count, tw[("1min", 1)].avg_amount) == (1, Decimal("50.00"))
    assert ("1min", 2) not in tw and tw[("1hour", 0)].total_amount == Decimal("200.00")
    lvl = user_level_metrics(paid).collect()
    assert [(r.user_level, r.user_count, r.order_count, r.total_amount, r.avg_amount_per_user) for r in lvl] == [
        (3, 2, 3, Decimal("200.00"), Decimal("100.00"))]
    city = sorted((r.city, r.order_count, r.total_amount) for r in city_metrics(paid).collect())
    assert city == [("A", 2, Decimal("150.00")), ("B", 1, Decimal("50.00"))]
    cats = [(r.rank, r.category, r.sales_count, r.sales_amount, r.order_count) for r in
            category_top(paid).orderBy("rank").collect()]
    assert cats == [(1, "Books", 2, Decimal("100.00"), 1), (2, "Toys", 5, Decimal("100.00"), 2)]
    brands = [(r.rank, r.brand, r.sales_count, r.sales_amount) for r in brand_top(paid).orderBy("rank").collect()]
    assert brands == [(1, "X", 6, Decimal("150.00")), (2, "Y", 1, Decimal("50.00"))]


def test_window_edges_and_top_n_cut(spark):
    rows = [(_at(12, 4, 59), "O1", "U1", 1, "A", "c00", "b00", 1, Decimal("1.00"), 2),
            (_at(12, 5, 0), "O2", "U1", 1, "A", "c00", "b00", 1, Decimal("1.00"), 2)]
    # Eleven categories and 21 brands in the 12:10 window; c09 and c10 tie at the cut, as do b19 and b20.
    for i in range(11):
        amount = Decimal(100 - i) if i < 10 else Decimal(91)
        rows.append((_at(12, 10, i), f"O{i}", "U1", 1, "A", f"c{i:02d}", f"b{i:02d}", 1, amount, 2))
    for i in range(11, 21):
        amount = Decimal(80 - i) if i < 20 else Decimal(61)
        rows.append((_at(12, 11, i), f"P{i}", "U1", 1, "A", None, f"b{i:02d}", 1, amount, 2))
    paid = _wide(spark, rows)
    starts = sorted({r.window_start.minute for r in time_window_metrics(paid).where("window_type = '5min'").collect()})
    assert starts == [0, 5, 10]
    cats = category_top(paid).where(F.minute("window_start") == 10).orderBy("rank").collect()
    assert len(cats) == 10 and cats[-1].category == "c09" and [r.rank for r in cats] == list(range(1, 11))
    brands = brand_top(paid).where(F.minute("window_start") == 10).orderBy("rank").collect()
    assert len(brands) == 20 and brands[-1].brand == "b19"


def test_dedup_of_keys_too_large_to_gather_matches_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        key = rng.choice(["HOT", "HOT", "HOT", "K1", "K2"])
        # Dense repeats over many hours, with sparse gaps of more than an hour now and then.
        offset_s = rng.choice([rng.uniform(0, 30_000), rng.uniform(40_000, 41_000), rng.uniform(50_000, 90_000)])
        rows.append((key, T0 + dt.timedelta(seconds=offset_s), rng.randint(0, 2), i))
    rows += [("HOT", T0 + dt.timedelta(seconds=3600 * h), 0, 10_000 + h) for h in range(30)]
    rows += rows[:40]
    frame = _dedup_input(spark, rows)
    want = sorted((k, ts.replace(tzinfo=None), p, o) for k, ts, p, o in brute_force_dedup(rows, 3600))
    for limit in (5, 1_000_000):
        got = sorted(tuple(r) for r in keep_first_within(frame, "k", fold_limit=limit).collect())
        assert got == want, limit


def test_behind_seconds_across_offset_chunks_matches_brute_force(spark):
    from orderlake.plans.feeds import behind_seconds

    rng = random.Random(3)
    rows = [("v", p, o, T0 + dt.timedelta(seconds=rng.uniform(0, 600))) for p in range(3) for o in range(40)]
    rows += rows[:10]  # whole-row copies share partition and offset
    frame = spark.createDataFrame(rows, ENVELOPE)
    got = sorted((r.partition, r.offset, round(r.behind, 6)) for r in behind_seconds(frame, chunk=7).collect())
    want = []
    for _, p, o, ts in rows:
        earlier = [t for _, q, k, t in rows if q == p and k < o]
        gap = max([(max(earlier) - ts).total_seconds(), 0]) if earlier else 0
        want.append((p, o, round(gap, 6)))
    assert got == sorted(want)


def test_next_pointers_match_brute_force_with_small_slices(spark):
    from orderlake.operators.dedup import _next_pointers

    rng = random.Random(9)
    ttl = 100
    rows = []
    for key in ("A", "B"):
        times = sorted({rng.choice([rng.randint(0, 2000), rng.randint(5000, 5300)]) for _ in range(80)})
        times += [t + ttl for t in times[:5] if t + ttl not in times]  # probes landing exactly on a row
        rows += [(key, t) for t in sorted(set(times))]
    instants = spark.createDataFrame(rows, "k string, t long")
    got = sorted((r.k, r.t, r.nxt) for r in _next_pointers(instants, "k", ttl, slice_us=7).collect())
    want = []
    for key, t in rows:
        later = [u for k, u in rows if k == key and u >= t + ttl]
        want.append((key, t, min(later) if later else None))
    assert got == sorted(want, key=lambda r: (r[0], r[1]))
