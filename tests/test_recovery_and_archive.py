"""Archived topics, repaired lines and the demand forecast.

All messages here are made up for the tests, except where stored tables are read.
"""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from tables import data_root

from orderlake.plans import customers, recovery
from orderlake.schemas import ENVELOPE

START = datetime(2026, 3, 1, 23, tzinfo=timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_second_repair_publishes_nothing(spark, tmp_path, folder):
    base, broker = str(data_root() / folder), str(tmp_path / "topics")
    published = lambda: spark.read.schema(ENVELOPE).parquet(f"{broker}/wide_msgs").select("partition", "offset", "value").collect()
    repaired = recovery.recover_lost_lines(spark, base, broker)
    once = published()
    assert len(once) == repaired.count()
    assert len({(m["partition"], m.offset) for m in once}) == len(once)
    assert recovery.recover_lost_lines(spark, base, broker).count() == len(once)
    assert sorted(published()) == sorted(once)


def test_forecasts_beat_repeating_the_day_before(spark):
    base = str(data_root() / "sf0.01")
    found = customers.product_demand_forecast(spark, base)
    day_before = customers.product_demand_forecast(spark, base, as_of="2026-03-13 12:30:00").select(
        "product_id", F.col("last_day_units").alias("day_before"))
    error = lambda guess: F.sum(F.abs(F.col(guess) - F.col("last_day_units"))).alias(guess)
    errors = found.join(day_before, "product_id").agg(error("last_day_forecast"), error("day_before")).first()
    assert 0 < errors.last_day_forecast <= errors.day_before
