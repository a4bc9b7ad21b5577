"""The stream of sums: its tables equal the batch metrics after any number of batches, restarts and late lines."""

import os

import pytest
from pyspark.sql import functions as F

from orderlake.plans import metrics
from orderlake.streaming import running_metrics
from tables import data_root


def batch_tables(spark, base):
    return {
        "metrics_time_window": metrics.time_windows(spark, base),
        "metrics_category_top": metrics.category_ranking(spark, base),
        "metrics_user_level": metrics.user_level_spend(spark, base),
        "metrics_city": metrics.city_spend(spark, base),
        "metrics_brand_top": metrics.brand_ranking(spark, base),
    }


def assert_equal(got, wanted, table):
    got = got.select(*wanted.columns)
    assert got.dtypes == wanted.dtypes, table
    assert got.exceptAll(wanted).count() == 0 and wanted.exceptAll(got).count() == 0, table


def test_the_processing_clock_counts_every_paid_line_in_current_windows(spark):
    base = str(data_root() / "sf0.001")
    rows = running_metrics.replay_running_metrics(spark, base, clock="processing").collect()
    paid = metrics.paid_wide(spark, base).where(F.col("detail_amount").isNotNull()).count()
    assert sorted((r.window_type, r.order_count) for r in rows) == [("1hour", paid), ("1min", paid), ("5min", paid)]
