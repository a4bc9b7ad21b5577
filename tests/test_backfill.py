"""Backfills of part of a stored period, odd messages and growth rates."""

import shutil

import pytest
from tables import data_root
from pyspark.sql import functions as F

from orderlake.functions.money import growth_percent
from orderlake.operators.decode import decode_orders
from orderlake.plans import dashboard
from orderlake.plans.backfill import backfill_metrics


def test_reports_read_a_store_that_a_job_has_filled(spark, tmp_path):
    out = str(tmp_path / "out")
    backfill_metrics(spark, str(data_root() / "sf0.001"), out)
    assert dashboard.top_cities_today(spark, f"{out}/metrics").count() > 0
    assert dashboard.today_order_count(spark, f"{out}/metrics").first()[0] > 0


def test_bad_messages_are_dropped_and_huge_amounts_are_null(spark):
    # Values made up for this test.
    good = ['{"orderId":"a","totalAmount":1e17}', '{"orderId":"b","totalAmount":"12.345"}', "{}"]
    bad = ["{'orderId':'a'}", '{"orderId":"a"} garbage', '{"orderId":"a"}{"orderId":"b"}', '{"orderId":"a"},{"orderId":"b"}', "NaN", '{"orderId":"a"}]', '{"orderId":"a"}] garbage', '{"orderId":"a"},',
           "null", "", None, "[]", "1", '"x"', '{"orderId":"a"', '[{"orderId":"a"}]']
    rows = spark.createDataFrame([(v, 0, i) for i, v in enumerate(good + bad)], "value string, partition int, offset long")
    decoded = decode_orders(rows.withColumn("timestamp", F.current_timestamp())).orderBy("offset").collect()
    assert [(row.order_id, row.total_amount and str(row.total_amount)) for row in decoded] == [("a", None), ("b", "12.35"), (None, None)]


@pytest.mark.parametrize("current, previous, wanted", [
    (13581, 10007, 35.71), (10007, 13581, -26.32), (5, 0, None), (5, None, None), (0, 4, -100.0), (1, 3, -66.67), (20001, 20000, 0.01)])
def test_growth_is_rounded_once(spark, current, previous, wanted):
    row = spark.createDataFrame([(current, previous)], "c long, p long").select(growth_percent(F.col("c"), F.col("p"))).first()
    assert row[0] == wanted
