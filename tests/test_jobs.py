"""Streaming jobs, stores and reports: streams equal batch, restarts and replays add nothing.

Rows built inside these tests (not read from the test tables) are made up for the tests.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from tables import data_root
from orderlake.plans import cleansing, dashboard
from orderlake.schemas import ENVELOPE
from orderlake.sources.archive import read_table, read_topic
from orderlake.sources.dimensions import DimensionLoadError, load_product_info, load_user_info, read_dimension
from orderlake.streaming import cleansing_job


@pytest.fixture(scope="module")
def base():
    return str(data_root() / "sf0.001")


def _split_by_time(spark, base, topic, folder, parts):
    """Write a topic as ``parts`` files in record-time order, as a live topic delivers it."""
    rows = read_topic(spark, base, topic).withColumn(
        "chunk", F.ntile(parts).over(Window.orderBy("timestamp", "partition", "offset"))
    )
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i}")
        rows.where(F.col("chunk") == i).drop("chunk").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(spark, src, dest_folder, name):
    """Add one chunk's Parquet file to a topic folder."""
    data = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.makedirs(dest_folder, exist_ok=True)
    os.link(os.path.join(src, data), os.path.join(dest_folder, f"{name}.parquet"))


def test_cleansing_stream_equals_batch_across_restarts(spark, base, tmp_path):
    orders_chunks = _split_by_time(spark, base, "order_msgs", str(tmp_path / "oc"), 3)
    lines_chunks = _split_by_time(spark, base, "line_msgs", str(tmp_path / "lc"), 3)
    orders, lines = str(tmp_path / "orders"), str(tmp_path / "lines")
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    users, products = os.path.join(base, "user_info.parquet"), os.path.join(base, "product_info.parquet")

    _move_in(spark, orders_chunks[0], orders, "o1")
    _move_in(spark, lines_chunks[0], lines, "l1")

    def run():
        cleansing_job.run_order_cleansing(spark, orders, lines, users, products, sink, checkpoint)

    run()
    first = cleansing_job.read_published_wide(spark, sink).count()
    for i in (1, 2):
        _move_in(spark, orders_chunks[i], orders, f"o{i + 1}")
        _move_in(spark, lines_chunks[i], lines, f"l{i + 1}")
    run()
    # A run with nothing new adds nothing.
    run()

    streamed = cleansing_job.read_published_wide(spark, sink)
    batch = cleansing.wide_lines(spark, base)
    assert 0 < first < streamed.count()
    assert streamed.count() == batch.count()
    # Spark cannot plan this comparison over the decoding steps of both sides, so it reads their stored rows.
    stored = []
    for name, rows in (("streamed", streamed), ("batch", batch)):
        rows.write.parquet(str(tmp_path / name))
        stored.append(spark.read.parquet(str(tmp_path / name)))
    streamed, batch = stored
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_cleansing_fails_the_batch_when_a_dimension_cannot_be_read(spark, base, tmp_path):
    with pytest.raises(Exception):
        cleansing_job.run_order_cleansing(
            spark,
            os.path.join(base, "order_msgs.parquet"),
            os.path.join(base, "line_msgs.parquet"),
            str(tmp_path / "no_users"),
            os.path.join(base, "product_info.parquet"),
            str(tmp_path / "sink"),
            str(tmp_path / "checkpoint"),
        )


def test_dimension_loads_reject_bad_rows_and_keep_the_old_table(spark, base, tmp_path):
    target = str(tmp_path / "user_info")
    users = read_table(spark, base, "user_info")
    loaded = load_user_info(users, target)
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, users.collect()))
    assert sorted(map(tuple, load_user_info(users, target).collect())) == sorted(map(tuple, users.collect()))
    with pytest.raises(DimensionLoadError):
        load_user_info(users.unionByName(users.limit(1)), target)
    with pytest.raises(DimensionLoadError):
        load_user_info(users.withColumn("city", F.when(F.col("user_level") == 1, None).otherwise(F.col("city"))), target)
    assert read_dimension(spark, target).count() == users.count()
    products = read_table(spark, base, "product_info")
    stored = load_product_info(products, str(tmp_path / "product_info"))
    assert stored.schema["price"].dataType.simpleString() == "decimal(10,2)"
    assert stored.count() == products.count()


def test_growth_figures_are_null_without_an_earlier_period(spark, tmp_path):
    at = dt.datetime(2026, 3, 14, 12, 5, tzinfo=dt.timezone.utc)
    rows = [("1min", at, at + dt.timedelta(minutes=1), 4, Decimal("10.00"), Decimal("2.50"), Decimal("5.00"), at)]
    schema = ("window_type string, window_start timestamp, window_end timestamp, order_count bigint, "
              "total_amount decimal(18,2), avg_amount decimal(10,2), max_amount decimal(10,2), create_time timestamp")
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "metrics_time_window.parquet"))
    base = str(tmp_path)
    assert dashboard.daily_order_growth(spark, base).first().growth_rate is None
    assert dashboard.hourly_sales_growth(spark, base).first().growth_rate_pct is None
    assert dashboard.today_order_count(spark, base).first().total_orders == 4
    assert dashboard.today_order_count(spark, base, as_of="2026-03-15 01:00:00").first().total_orders == 0
    assert dashboard.today_sales(spark, base, as_of="2026-03-15 01:00:00").first().total_sales == Decimal("0.00")
    assert dashboard.today_avg_order_price(spark, base, as_of="2026-03-15 01:00:00").first().avg_order_price is None
    assert dashboard.current_order_rate(spark, base).first().current_order_rate == 4


def test_a_dimension_load_that_fails_midway_leaves_the_old_version(spark, base, tmp_path, monkeypatch):
    from orderlake.sources import dimensions

    target = str(tmp_path / "user_info")
    users = read_table(spark, base, "user_info")
    load_user_info(users.limit(50), target)
    # One row cannot be written, which the check before the write does not notice.
    broken = users.repartition(4).withColumn("city", F.when(F.col("user_id") == users.first().user_id, F.raise_error(F.lit("lost"))).otherwise(F.col("city")))
    with monkeypatch.context() as patched:
        patched.setattr(dimensions, "check_dimension", lambda *_: {"rows": 1})
        with pytest.raises(Exception, match="lost"):
            load_user_info(broken, target)
    assert read_dimension(spark, target).count() == 50
    assert load_user_info(users, target).count() == read_dimension(spark, target).count() == users.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_encoded_wide_messages_decode_back_exactly(spark, folder):
    from orderlake.operators.decode import decode_wide

    base_dir = str(data_root() / folder)
    encoded = cleansing.encoded_wide_messages(spark, base_dir)
    envelope = encoded.select("value", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                              F.col("event_ts").alias("timestamp"))
    back = decode_wide(envelope)
    original = cleansing.decoded_wide(spark, base_dir)
    assert back.count() == original.count() == encoded.count()
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_wide_messages_are_published_to_a_kafka_topic(spark, monkeypatch):
    # Stands in for the connector, which needs a broker: keeps what the writer was told.
    told = {}
    writer = type(spark.range(1).write)
    monkeypatch.setattr(writer, "format", lambda self, name: told.update(format=name) or self)
    monkeypatch.setattr(writer, "option", lambda self, key, value: told.update({key: value}) or self)
    monkeypatch.setattr(writer, "save", lambda self: told.update(columns=self._df.columns))
    messages = spark.createDataFrame([("{}", None)], "value string, event_ts timestamp")
    cleansing_job.publish_to_topic("broker:9092", "wide")(messages, 3)
    assert told == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "topic": "wide", "columns": ["value"]}
