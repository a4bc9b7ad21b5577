"""Batch backfill: archived header and line topics -> wide lines -> metric store.

The wide lines are computed and stored once, so all five metric tables are
built from stored rows rather than by re-running the cleansing flow five times.
A period is rebuilt in whole UTC days, each of which replaces what was stored
for it: a rerun neither duplicates rows nor leaves any that have lost their
source.  Only the orders and lines that occur in these days are cleaned.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.timecols import utc_day_key
from orderlake.operators.validate import paid_lines
from orderlake.plans.cleansing import archived_flow, stage_table
from orderlake.plans.metrics import metric_tables
from orderlake.schemas import TIME_WINDOW_COLUMNS, WIDE_COLUMNS
from orderlake.session import scratch_path
from orderlake.sources.metric_store import read_metric_table, replace_days, replace_metric_days


def _instant(value) -> datetime:
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    return datetime.fromisoformat(str(value)).replace(tzinfo=timezone.utc)


def _day_key(value, round_up: bool = False) -> int | None:
    """The UTC day that holds an instant, or the last one that begins before it."""
    if value is None:
        return None
    instant = _instant(value).astimezone(timezone.utc)
    return int((instant - timedelta(microseconds=1) if round_up else instant).strftime("%Y%m%d"))


def _day_start(day: int | None, days_later: int = 0) -> datetime | None:
    """Midnight UTC at the beginning of a day, or of one that follows it."""
    if day is None:
        return None
    return datetime.strptime(str(day), "%Y%m%d").replace(tzinfo=timezone.utc) + timedelta(days=days_later)


def _in_days(rows: DataFrame, first_day: int | None, last_day: int | None) -> DataFrame:
    if first_day is not None:
        rows = rows.where(F.col("day") >= first_day)
    if last_day is not None:
        rows = rows.where(F.col("day") <= last_day)
    return rows


def backfill_metrics(
    spark: SparkSession,
    base_dir: str,
    out_dir: str,
    start=None,
    end=None,
) -> DataFrame:
    """Rebuild wide lines and the five metric tables for the UTC days that ``[start, end)`` touches.

    Reads the archived topics and dimensions under ``base_dir``; writes
    ``out_dir/wide_lines`` and ``out_dir/metrics/<table>.parquet``.  With no period,
    everything archived is rebuilt.  Days are always rebuilt whole: what they held
    before is replaced, also where nothing is left, and other days stay untouched.
    Returns the stored time-window rows of these days.  Windows follow each wide
    line's event_ts, the later record time of its header and line.
    """
    first_day, last_day = _day_key(start), _day_key(end, round_up=True)
    wide = archived_flow(spark, base_dir, _day_start(first_day), _day_start(last_day, 1)).wide.select(*WIDE_COLUMNS, "event_ts")
    wide = stage_table(
        _in_days(wide.withColumn("day", utc_day_key(F.col("event_ts"))), first_day, last_day), "backfilled-lines")
    replace_days(wide, os.path.join(out_dir, "wide_lines"), ["event_ts"], first_day, last_day)
    store = os.path.join(out_dir, "metrics")
    for table, rows in metric_tables(paid_lines(wide)).items():
        replace_metric_days(rows, store, table, first_day, last_day)
    stored = read_metric_table(spark, store, "metrics_time_window")
    return _in_days(stored, first_day, last_day).select(*TIME_WINDOW_COLUMNS)


def backfill_time_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill every archived order into a fresh store; return its time-window rows."""
    return backfill_metrics(spark, base_dir, scratch_path(spark, "metrics-backfill"))
