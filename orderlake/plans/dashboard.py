"""Dashboard figures, charts and tables over the stored metric tables.

Each report reads the metric store of a warehouse snapshot and takes
``as_of``, the instant treated as "now" (default: the snapshot's instant).
"Today" is the UTC date of ``as_of``.  Time filters are plain range
predicates on ``window_start``, so Parquet min/max statistics skip row groups;
of a day-partitioned store only the days in the range are read.

Every report has a reference statement in DuckDB SQL beside it, over the same
tables, that states what it returns; tests compare the two.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.money import growth_percent
from orderlake.functions.timecols import floor_div, floor_to, seconds_between, timestamp_literal, utc_date
from orderlake.plans.snapshot import SNAPSHOT_AS_OF
from orderlake.schemas import MONEY
from orderlake.session import use_utc
from orderlake.sources.archive import read_table


def _instant(value) -> datetime:
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    return datetime.fromisoformat(str(value)).replace(tzinfo=timezone.utc)


def _day_bounds(as_of) -> tuple[datetime, datetime]:
    now = _instant(as_of)
    start = now.replace(hour=0, minute=0, second=0, microsecond=0)
    return start, start + timedelta(days=1)


def _lit(ts: datetime) -> Column:
    return timestamp_literal(ts)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, name)


def _minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir, "metrics_time_window").where(F.col("window_type") == "1min")


def _started(rows: DataFrame, start: datetime, end: datetime | None = None) -> DataFrame:
    """Rows with ``start <= window_start < end``; of a day-partitioned store, only those days are read."""
    day = lambda ts: int(ts.astimezone(timezone.utc).strftime("%Y%m%d"))
    by_day = "day" in rows.columns
    rows = rows.where(F.col("window_start") >= _lit(start))
    if by_day:
        rows = rows.where(F.col("day") >= day(start))
    if end is not None:
        rows = rows.where(F.col("window_start") < _lit(end))
    if by_day and end is not None:
        rows = rows.where(F.col("day") <= day(end))
    return rows


# --- headline figures ---------------------------------------------------------

TODAY_ORDER_COUNT_SQL = """
SELECT CAST(COALESCE(SUM(order_count), 0) AS BIGINT) AS total_orders
FROM metrics_time_window
WHERE window_type = '1min'
  AND CAST(window_start AT TIME ZONE 'UTC' AS DATE) = DATE '2026-03-14'
"""


def today_order_count(spark: SparkSession, base_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Lines paid today, summed from the stored 1-minute totals (0 when none)."""
    start, end = _day_bounds(as_of)
    rows = _minutes(spark, base_dir).transform(_started, start, end)
    return rows.agg(F.coalesce(F.sum("order_count"), F.lit(0)).cast("long").alias("total_orders"))


TODAY_SALES_SQL = """
SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(18,2)) AS total_sales
FROM metrics_time_window
WHERE window_type = '1min'
  AND CAST(window_start AT TIME ZONE 'UTC' AS DATE) = DATE '2026-03-14'
"""


def today_sales(spark: SparkSession, base_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Paid amount today from the stored 1-minute totals (0.00 when none)."""
    start, end = _day_bounds(as_of)
    rows = _minutes(spark, base_dir).transform(_started, start, end)
    return rows.agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("total_sales"))


TODAY_AVG_ORDER_PRICE_SQL = """
SELECT CAST(AVG(avg_amount) AS DOUBLE) AS avg_order_price
FROM metrics_time_window
WHERE window_type = '1min'
  AND CAST(window_start AT TIME ZONE 'UTC' AS DATE) = DATE '2026-03-14'
"""


def today_avg_order_price(spark: SparkSession, base_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Plain mean of today's stored 1-minute average amounts (NULL when none)."""
    start, end = _day_bounds(as_of)
    rows = _minutes(spark, base_dir).transform(_started, start, end)
    return rows.agg(F.avg("avg_amount").cast("double").alias("avg_order_price"))


DAILY_ORDER_GROWTH_SQL = """
WITH d AS (
  SELECT
    SUM(CASE WHEN CAST(window_start AT TIME ZONE 'UTC' AS DATE) = DATE '2026-03-14' THEN order_count END) AS t,
    SUM(CASE WHEN CAST(window_start AT TIME ZONE 'UTC' AS DATE) = DATE '2026-03-13' THEN order_count END) AS y
  FROM metrics_time_window WHERE window_type = '1min'
)
SELECT CAST(CASE WHEN y IS NULL OR y = 0 THEN NULL
            ELSE ROUND((CAST(COALESCE(t, 0) AS DECIMAL(38,2)) - y) * 100 / CAST(y AS DECIMAL(38,2)), 2) END AS DOUBLE)
       AS growth_rate
FROM d
"""


def daily_order_growth(spark: SparkSession, base_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Percent change of today's line count against all of yesterday (NULL when yesterday is 0)."""
    start, end = _day_bounds(as_of)
    y_start = start - timedelta(days=1)
    rows = _minutes(spark, base_dir).transform(_started, y_start, end)
    sums = rows.agg(
        F.coalesce(F.sum(F.when(F.col("window_start") >= _lit(start), F.col("order_count"))), F.lit(0)).alias("t"),
        F.sum(F.when(F.col("window_start") < _lit(start), F.col("order_count"))).alias("y"),
    )
    return sums.select(growth_percent(F.col("t"), F.col("y")).alias("growth_rate"))


HOURLY_SALES_GROWTH_SQL = """
WITH h AS (
  SELECT
    SUM(CASE WHEN date_trunc('hour', window_start AT TIME ZONE 'UTC') = TIMESTAMP '2026-03-14 12:00:00' THEN total_amount END) AS c,
    SUM(CASE WHEN date_trunc('hour', window_start AT TIME ZONE 'UTC') = TIMESTAMP '2026-03-14 11:00:00' THEN total_amount END) AS p
  FROM metrics_time_window WHERE window_type = '1min'
)
SELECT CAST(CASE WHEN p IS NULL OR p = 0 THEN NULL
            ELSE ROUND((CAST(COALESCE(c, 0) AS DECIMAL(38,2)) - p) * 100 / CAST(p AS DECIMAL(38,2)), 2) END AS DOUBLE)
       AS growth_rate_pct
FROM h
"""


def hourly_sales_growth(spark: SparkSession, base_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Percent change of paid amount in the current clock hour against the previous one.

    The current hour counts only what is stored so far; NULL when the previous
    hour is 0 or absent.
    """
    hour = _instant(as_of).replace(minute=0, second=0, microsecond=0)
    prev = hour - timedelta(hours=1)
    rows = _minutes(spark, base_dir).transform(_started, prev, hour + timedelta(hours=1))
    sums = rows.agg(
        F.coalesce(F.sum(F.when(F.col("window_start") >= _lit(hour), F.col("total_amount"))), F.lit(0)).alias("c"),
        F.sum(F.when(F.col("window_start") < _lit(hour), F.col("total_amount"))).alias("p"),
    )
    return sums.select(growth_percent(F.col("c"), F.col("p")).alias("growth_rate_pct"))


CURRENT_ORDER_RATE_SQL = """
SELECT order_count AS current_order_rate
FROM metrics_time_window
WHERE window_type = '1min'
ORDER BY window_start DESC, order_count DESC
LIMIT 1
"""


def current_order_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line count of the newest stored minute, however old (largest if copies differ)."""
    return (
        _minutes(spark, base_dir)
        .orderBy(F.col("window_start").desc(), F.col("order_count").desc())
        .limit(1)
        .select(F.col("order_count").alias("current_order_rate"))
    )


# --- charts -----------------------------------------------------------------

SALES_TREND_SQL = """
SELECT window_start AS time, order_count, total_amount
FROM metrics_time_window
WHERE window_type = '1min'
  AND window_start BETWEEN TIMESTAMPTZ '2026-03-14 09:30:00+00' AND TIMESTAMPTZ '2026-03-14 12:30:00+00'
ORDER BY time
"""


def sales_trend(spark: SparkSession, base_dir: str, start=None, end=None, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Stored 1-minute line counts and amounts with start <= window_start <= end, oldest first.

    The range defaults to the three hours up to ``as_of``.
    """
    end = _instant(end or as_of)
    start = _instant(start) if start else end - timedelta(hours=3)
    rows = _minutes(spark, base_dir).transform(_started, start, end + timedelta(microseconds=1))
    return rows.select(F.col("window_start").alias("time"), "order_count", "total_amount").orderBy("time")


ORDER_TREND_LAST_HOUR_SQL = """
SELECT window_start AS time, order_count
FROM metrics_time_window
WHERE window_type = '1min' AND window_start >= TIMESTAMPTZ '2026-03-14 11:30:00+00'
ORDER BY time
"""


def order_trend_last_hour(spark: SparkSession, base_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Stored 1-minute line counts since one hour before ``as_of`` (no upper bound), oldest first."""
    since = _instant(as_of) - timedelta(hours=1)
    rows = _minutes(spark, base_dir).transform(_started, since)
    return rows.select(F.col("window_start").alias("time"), "order_count").orderBy("time")


RESAMPLED_ORDER_TREND_SQL = """
SELECT to_timestamp(floor(epoch(window_start) / 900) * 900) AS time, AVG(order_count) AS avg_orders
FROM metrics_time_window
WHERE window_start BETWEEN TIMESTAMPTZ '2026-03-14 06:30:00+00' AND TIMESTAMPTZ '2026-03-14 12:30:00+00'
GROUP BY 1
ORDER BY time
"""

RESAMPLED_MINUTE_TREND_SQL = """
SELECT to_timestamp(floor(epoch(window_start) / 900) * 900) AS time, AVG(order_count) AS avg_orders
FROM metrics_time_window
WHERE window_type = '1min'
  AND window_start BETWEEN TIMESTAMPTZ '2026-03-14 06:30:00+00' AND TIMESTAMPTZ '2026-03-14 12:30:00+00'
GROUP BY 1
ORDER BY time
"""


def resampled_order_trend(
    spark: SparkSession,
    base_dir: str,
    start=None,
    end=None,
    bucket_minutes: int = 15,
    window_type: str | None = None,
    as_of=SNAPSHOT_AS_OF,
) -> DataFrame:
    """Mean stored line count per epoch-aligned bucket of window_start, oldest first.

    With ``window_type`` None every grain is mixed in (the mixed-grain
    chart); pass '1min' for the grain-filtered form.  The range defaults to the
    six hours up to ``as_of``, bounds included.
    """
    end = _instant(end or as_of)
    start = _instant(start) if start else end - timedelta(hours=6)
    rows = _started(_table(spark, base_dir, "metrics_time_window"), start, end + timedelta(microseconds=1))
    if window_type is not None:
        rows = rows.where(F.col("window_type") == window_type)
    return (
        rows.groupBy(floor_to(F.col("window_start"), bucket_minutes * 60).alias("time"))
        .agg(F.avg("order_count").cast("double").alias("avg_orders"))
        .orderBy("time")
    )


def resampled_minute_trend(spark: SparkSession, base_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Mean stored 1-minute line count per 15-minute bucket over the last six hours."""
    return resampled_order_trend(spark, base_dir, window_type="1min", as_of=as_of)


# --- tables -----------------------------------------------------------------

RECENT_MINUTE_DETAILS_SQL = """
SELECT strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS time,
       order_count,
       CAST(ROUND(total_amount, 2) AS DECIMAL(18,2)) AS total_amount,
       CAST(ROUND(avg_amount, 2) AS DECIMAL(18,2)) AS avg_amount,
       CAST(ROUND(max_amount, 2) AS DECIMAL(18,2)) AS max_amount
FROM metrics_time_window
WHERE window_type = '1min'
ORDER BY window_start DESC, create_time DESC
LIMIT 20
"""


def recent_minute_details(spark: SparkSession, base_dir: str, limit: int = 20) -> DataFrame:
    """The newest stored 1-minute rows with formatted time and amounts rounded to cents."""
    return (
        _minutes(spark, base_dir)
        .orderBy(F.col("window_start").desc(), F.col("create_time").desc())
        .limit(limit)
        .select(
            F.date_format("window_start", "yyyy-MM-dd HH:mm:ss").alias("time"),
            "order_count",
            F.round("total_amount", 2).cast(MONEY).alias("total_amount"),
            F.round("avg_amount", 2).cast(MONEY).alias("avg_amount"),
            F.round("max_amount", 2).cast(MONEY).alias("max_amount"),
        )
    )


CATEGORY_SALES_LAST_HOUR_SQL = """
SELECT category, CAST(SUM(sales_amount) AS DECIMAL(18,2)) AS sales_amount
FROM metrics_category_top
WHERE window_start >= TIMESTAMPTZ '2026-03-14 11:30:00+00'
GROUP BY category
ORDER BY sales_amount DESC, category
"""


def category_sales_last_hour(spark: SparkSession, base_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Stored category sales summed since one hour before ``as_of``, largest first.

    Only the stored top-10 rows of each window are seen.
    """
    since = _instant(as_of) - timedelta(hours=1)
    rows = _table(spark, base_dir, "metrics_category_top").transform(_started, since)
    return (
        rows.groupBy("category")
        .agg(F.sum("sales_amount").cast(MONEY).alias("sales_amount"))
        .orderBy(F.col("sales_amount").desc(), F.col("category").asc())
    )


def latest_window(rows: DataFrame) -> DataFrame:
    """Rows whose window_end is the table's greatest (a one-row, broadcast semi-join)."""
    newest = rows.agg(F.max("window_end").alias("newest_end"))
    return rows.join(F.broadcast(newest), F.col("window_end") == F.col("newest_end"), "left_semi")


LATEST_CATEGORY_RANKING_SQL = """
SELECT category, sales_amount, sales_count
FROM metrics_category_top
WHERE window_end = (SELECT MAX(window_end) FROM metrics_category_top)
ORDER BY rank, category, create_time
LIMIT 10
"""


def latest_category_ranking(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """The stored category ranking of the newest window, by rank."""
    rows = latest_window(_table(spark, base_dir, "metrics_category_top"))
    return rows.orderBy("rank", "category", "create_time").limit(limit).select(
        "category", "sales_amount", "sales_count"
    )


LATEST_BRAND_RANKING_SQL = """
SELECT brand, sales_amount, sales_count
FROM metrics_brand_top
WHERE window_end = (SELECT MAX(window_end) FROM metrics_brand_top)
ORDER BY rank, brand, create_time
LIMIT 10
"""


def latest_brand_ranking(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """The first ten of the stored brand ranking of the newest window."""
    rows = latest_window(_table(spark, base_dir, "metrics_brand_top"))
    return rows.orderBy("rank", "brand", "create_time").limit(limit).select("brand", "sales_amount", "sales_count")


LATEST_USER_LEVEL_SPEND_SQL = """
SELECT 'Level ' || CAST(user_level AS VARCHAR) AS level_name, order_count, total_amount,
       CAST(ROUND(avg_amount_per_user, 2) AS DECIMAL(18,2)) AS avg_amount_per_user
FROM metrics_user_level
WHERE window_end = (SELECT MAX(window_end) FROM metrics_user_level)
ORDER BY user_level
"""


def latest_user_level_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spending by user level in the newest stored window, labelled 'Level N'."""
    rows = latest_window(_table(spark, base_dir, "metrics_user_level"))
    return rows.orderBy("user_level").select(
        F.concat(F.lit("Level "), F.col("user_level").cast("string")).alias("level_name"),
        "order_count",
        "total_amount",
        F.round("avg_amount_per_user", 2).cast(MONEY).alias("avg_amount_per_user"),
    )


TOP_CITIES_LAST_6H_SQL = """
SELECT city, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS total_amount, CAST(SUM(order_count) AS BIGINT) AS order_count
FROM metrics_city
WHERE window_start >= TIMESTAMPTZ '2026-03-14 06:30:00+00'
GROUP BY city
ORDER BY total_amount DESC, city
LIMIT 15
"""


def top_cities_last_6h(spark: SparkSession, base_dir: str, as_of=SNAPSHOT_AS_OF, limit: int = 15) -> DataFrame:
    """The cities with the most paid amount since six hours before ``as_of``."""
    since = _instant(as_of) - timedelta(hours=6)
    rows = _table(spark, base_dir, "metrics_city").transform(_started, since)
    return (
        rows.groupBy("city")
        .agg(F.sum("total_amount").cast(MONEY).alias("total_amount"), F.sum("order_count").cast("long").alias("order_count"))
        .orderBy(F.col("total_amount").desc(), F.col("city").asc())
        .limit(limit)
    )


TOP_CITIES_TODAY_SQL = """
SELECT city, CAST(SUM(order_count) AS BIGINT) AS total_orders, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS total_amount
FROM metrics_city
WHERE CAST(window_start AT TIME ZONE 'UTC' AS DATE) = DATE '2026-03-14'
GROUP BY city
ORDER BY total_amount DESC, city
LIMIT 10
"""


def top_cities_today(spark: SparkSession, base_dir: str, as_of=SNAPSHOT_AS_OF, limit: int = 10) -> DataFrame:
    """The cities with the most paid amount today."""
    start, end = _day_bounds(as_of)
    rows = _table(spark, base_dir, "metrics_city").transform(_started, start, end)
    return (
        rows.groupBy("city")
        .agg(F.sum("order_count").cast("long").alias("total_orders"), F.sum("total_amount").cast(MONEY).alias("total_amount"))
        .orderBy(F.col("total_amount").desc(), F.col("city").asc())
        .limit(limit)
    )


LOW_ORDER_RATE_ALERTS_SQL = """
WITH grid AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-13 12:30:00+00', TIMESTAMPTZ '2026-03-14 12:29:00+00', INTERVAL 1 MINUTE)) AS t
), c AS (
  SELECT g.t, COALESCE(SUM(m.order_count), 0) AS n
  FROM grid g LEFT JOIN metrics_time_window m ON m.window_type = '1min' AND m.window_start = g.t
  GROUP BY g.t
)
SELECT a.t AS alert_minute, CAST(MAX(b.n) AS BIGINT) AS max_orders
FROM c a JOIN c b ON b.t BETWEEN a.t - INTERVAL 4 MINUTE AND a.t
WHERE a.t >= TIMESTAMPTZ '2026-03-13 12:34:00+00'
GROUP BY a.t
HAVING MAX(b.n) < 10
ORDER BY alert_minute
"""


def low_order_rate_alerts(
    spark: SparkSession,
    base_dir: str,
    start=None,
    end=None,
    threshold: int = 10,
    span_minutes: int = 5,
    as_of=SNAPSHOT_AS_OF,
) -> DataFrame:
    """Minutes t at which the line count stayed below ``threshold`` for ``span_minutes``.

    c(t) sums the stored 1-minute counts at t (0 when none is stored), for
    start <= t < end; an alert at t needs t - span + 1 >= start and every count
    in the span below the threshold.  Each minute's count is fanned out to the
    ``span`` alert minutes it belongs to and reduced per alert minute, a
    parallel aggregation with no single-partition window.  The range defaults to
    the day before ``as_of``.
    """
    end = _instant(end or as_of)
    start = _instant(start) if start else end - timedelta(days=1)
    minutes = int((end - start).total_seconds() // 60)
    grid = spark.range(minutes).select((_lit(start) + F.make_dt_interval(mins=F.col("id").cast("int"))).alias("t"))
    counts = (
        _minutes(spark, base_dir)
        .transform(_started, start, end)
        .groupBy(F.col("window_start").alias("t"))
        .agg(F.sum("order_count").alias("n"))
    )
    per_minute = grid.join(counts, "t", "left").select("t", F.coalesce("n", F.lit(0)).alias("n"))
    fanned = per_minute.select(
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(span_minutes - 1)),
                lambda k: F.col("t") + F.make_dt_interval(mins=k),
            )
        ).alias("alert_minute"),
        "n",
    ).where(F.col("alert_minute") < _lit(end))
    return (
        fanned.groupBy("alert_minute")
        .agg(F.count(F.lit(1)).alias("minutes"), F.max("n").cast("long").alias("max_orders"))
        .where((F.col("minutes") == span_minutes) & (F.col("max_orders") < threshold))
        .select("alert_minute", "max_orders")
        .orderBy("alert_minute")
    )


# --- monitoring and inspection ------------------------------------------------

# Short display name of each stored metric table, in report order.
FRESHNESS_TABLES = [
    ("time_window", "metrics_time_window"),
    ("category_top", "metrics_category_top"),
    ("user_level", "metrics_user_level"),
    ("city", "metrics_city"),
    ("brand_top", "metrics_brand_top"),
]

TABLE_FRESHNESS_SQL = " UNION ALL ".join(
    f"""SELECT '{short}' AS table_name, MAX(window_start) AS latest_time, COUNT(*) AS total_rows,
       CAST(date_diff('second', MAX(window_start), TIMESTAMPTZ '2026-03-14 12:30:00+00') AS BIGINT) AS delay_seconds
FROM {table}"""
    for short, table in FRESHNESS_TABLES
)


def table_freshness(spark: SparkSession, base_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Per metric table: newest window_start, stored rows and seconds behind ``as_of``."""
    now = _lit(_instant(as_of))
    parts = []
    for short, table in FRESHNESS_TABLES:
        stats = _table(spark, base_dir, table).agg(
            F.max("window_start").alias("latest_time"), F.count(F.lit(1)).alias("total_rows")
        )
        parts.append(
            stats.select(
                F.lit(short).alias("table_name"),
                "latest_time",
                "total_rows",
                seconds_between(F.col("latest_time"), now).alias("delay_seconds"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


WEEKLY_VOLUME_SQL = """
SELECT CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS date, window_type,
       COUNT(*) AS record_count, CAST(SUM(order_count) AS BIGINT) AS total_orders,
       CAST(SUM(total_amount) AS DECIMAL(18,2)) AS total_sales
FROM metrics_time_window
WHERE window_start >= TIMESTAMPTZ '2026-03-07 00:00:00+00'
GROUP BY 1, 2
ORDER BY date DESC, window_type
"""


def weekly_volume(spark: SparkSession, base_dir: str, as_of=SNAPSHOT_AS_OF, days: int = 7) -> DataFrame:
    """Stored rows, lines and amount per UTC date and grain since today minus ``days``."""
    start, _ = _day_bounds(as_of)
    rows = _table(spark, base_dir, "metrics_time_window").transform(_started, start - timedelta(days=days))
    return (
        rows.groupBy(utc_date(F.col("window_start")).alias("date"), "window_type")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.sum("order_count").cast("long").alias("total_orders"),
            F.sum("total_amount").cast(MONEY).alias("total_sales"),
        )
        .orderBy(F.col("date").desc(), F.col("window_type").asc())
    )


_TIME_WINDOW_ROW = [
    "window_type", "window_start", "window_end", "order_count", "total_amount", "avg_amount", "max_amount",
    "create_time",
]

RECENT_TIME_WINDOWS_SQL = """
SELECT window_type, window_start, window_end, order_count, total_amount, avg_amount, max_amount, create_time
FROM metrics_time_window
ORDER BY window_start DESC, window_type, create_time DESC
LIMIT 10
"""


def recent_time_windows(spark: SparkSession, base_dir: str, window_type: str | None = None, limit: int = 10) -> DataFrame:
    """The newest stored time-window rows, across all grains or for one."""
    rows = _table(spark, base_dir, "metrics_time_window")
    if window_type is not None:
        rows = rows.where(F.col("window_type") == window_type)
    return (
        rows.orderBy(F.col("window_start").desc(), F.col("window_type").asc(), F.col("create_time").desc())
        .limit(limit)
        .select(*_TIME_WINDOW_ROW)
    )


RECENT_MINUTE_WINDOWS_SQL = """
SELECT window_type, window_start, window_end, order_count, total_amount, avg_amount, max_amount, create_time
FROM metrics_time_window
WHERE window_type = '1min'
ORDER BY window_start DESC, create_time DESC
LIMIT 10
"""


def recent_minute_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten newest stored 1-minute rows."""
    return recent_time_windows(spark, base_dir, window_type="1min")


USER_LEVEL_HISTORY_SQL = """
SELECT window_start, window_end, user_level, user_count, order_count, total_amount, avg_amount_per_user, create_time
FROM metrics_user_level
ORDER BY window_start DESC, user_level, create_time DESC
LIMIT 20
"""


def user_level_history(spark: SparkSession, base_dir: str, limit: int = 20) -> DataFrame:
    """The newest stored user-level rows."""
    return (
        _table(spark, base_dir, "metrics_user_level")
        .orderBy(F.col("window_start").desc(), F.col("user_level").asc(), F.col("create_time").desc())
        .limit(limit)
        .select("window_start", "window_end", "user_level", "user_count", "order_count", "total_amount",
                "avg_amount_per_user", "create_time")
    )


METRIC_STORE_RECONCILIATION_SQL = """
WITH five AS (
  SELECT window_start, SUM(total_amount) AS five_min_total
  FROM metrics_time_window WHERE window_type = '5min' GROUP BY window_start
)
SELECT f.window_start,
  CAST(f.five_min_total AS DECIMAL(18,2)) AS five_min_total,
  CAST(COALESCE((SELECT SUM(m.total_amount) FROM metrics_time_window m
    WHERE m.window_type = '1min' AND m.window_start >= f.window_start
      AND m.window_start < f.window_start + INTERVAL 5 MINUTE), 0) AS DECIMAL(18,2)) AS minute_total,
  CAST(COALESCE((SELECT SUM(c.total_amount) FROM metrics_city c WHERE c.window_start = f.window_start), 0) AS DECIMAL(18,2)) AS city_total,
  CAST(COALESCE((SELECT SUM(u.total_amount) FROM metrics_user_level u WHERE u.window_start = f.window_start), 0) AS DECIMAL(18,2)) AS level_total
FROM five f
"""


def metric_store_reconciliation(spark: SparkSession, base_dir: str, span_minutes: int = 5) -> DataFrame:
    """Per stored 5-minute window: its total beside the stored 1-minute, city and
    user-level totals for the same span (0.00 where none is stored).

    Every side is reduced to one row per window_start before it is joined, so
    the joins are one-to-one.  Minute rows are matched to spans by a bucket
    key plus the exact range test, so no alignment of the stored starts is
    assumed.
    """
    span_us = span_minutes * 60 * 1_000_000
    tw = _table(spark, base_dir, "metrics_time_window")
    five = (
        tw.where(F.col("window_type") == f"{span_minutes}min")
        .groupBy("window_start")
        .agg(F.sum("total_amount").alias("five_min_total"))
    )
    minute_sums = (
        tw.where(F.col("window_type") == "1min")
        .groupBy(F.col("window_start").alias("m_start"))
        .agg(F.sum("total_amount").alias("m_total"))
        .withColumn("bucket", floor_div(F.unix_micros("m_start"), span_us))
    )
    s_us = F.unix_micros(F.col("window_start"))
    spans = five.select(
        "window_start",
        F.explode(F.array_distinct(F.array(floor_div(s_us, span_us), floor_div(s_us + span_us - 1, span_us)))).alias(
            "s_bucket"
        ),
    )
    minute_total = (
        spans.join(
            minute_sums,
            (F.col("s_bucket") == F.col("bucket"))
            & (F.col("m_start") >= F.col("window_start"))
            & (F.col("m_start") < F.col("window_start") + F.make_dt_interval(mins=F.lit(span_minutes))),
        )
        .groupBy("window_start")
        .agg(F.sum("m_total").alias("minute_total"))
    )
    city_total = _table(spark, base_dir, "metrics_city").groupBy("window_start").agg(
        F.sum("total_amount").alias("city_total")
    )
    level_total = _table(spark, base_dir, "metrics_user_level").groupBy("window_start").agg(
        F.sum("total_amount").alias("level_total")
    )
    zero = F.lit(0).cast(MONEY)
    return (
        five.join(minute_total, "window_start", "left")
        .join(city_total, "window_start", "left")
        .join(level_total, "window_start", "left")
        .select(
            "window_start",
            F.col("five_min_total").cast(MONEY).alias("five_min_total"),
            F.coalesce(F.col("minute_total").cast(MONEY), zero).alias("minute_total"),
            F.coalesce(F.col("city_total").cast(MONEY), zero).alias("city_total"),
            F.coalesce(F.col("level_total").cast(MONEY), zero).alias("level_total"),
        )
    )


REPEATED_TIME_WINDOWS_SQL = """
SELECT window_type, window_start, COUNT(*) AS copies, MIN(create_time) AS first_created, MAX(create_time) AS last_created,
       COUNT(DISTINCT (window_end, order_count, total_amount, avg_amount, max_amount)) = 1 AS same_values
FROM metrics_time_window
GROUP BY window_type, window_start
HAVING COUNT(*) > 1
"""


def repeated_time_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time windows the at-least-once writer stored more than once."""
    values = F.struct("window_end", "order_count", "total_amount", "avg_amount", "max_amount")
    return (
        _table(spark, base_dir, "metrics_time_window")
        .groupBy("window_type", "window_start")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("create_time").alias("first_created"),
            F.max("create_time").alias("last_created"),
            (F.min(values) == F.max(values)).alias("same_values"),
        )
        .where(F.col("copies") > 1)
    )


# --- checks after setup and seeding -------------------------------------------

TABLE_ROW_COUNTS_SQL = """
SELECT 'user_info' AS table_name, COUNT(*) AS row_count FROM user_info
UNION ALL SELECT 'product_info', COUNT(*) FROM product_info
UNION ALL SELECT 'metrics_time_window', COUNT(*) FROM metrics_time_window
"""


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of both dimensions and of the time-window metric table."""
    parts = [
        _table(spark, base_dir, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in ("user_info", "product_info", "metrics_time_window")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


USERS_BY_LEVEL_SQL = """
SELECT user_level, COUNT(*) AS count FROM user_info GROUP BY user_level ORDER BY user_level
"""


def users_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of users at each user level, by level."""
    return _table(spark, base_dir, "user_info").groupBy("user_level").count().orderBy("user_level")


TOP_USER_CITIES_SQL = """
SELECT city, COUNT(*) AS count FROM user_info GROUP BY city ORDER BY count DESC, city LIMIT 10
"""


def top_user_cities(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """The cities with the most users (cities compared exactly as stored)."""
    return (
        _table(spark, base_dir, "user_info")
        .groupBy("city")
        .count()
        .orderBy(F.col("count").desc(), F.col("city").asc())
        .limit(limit)
    )


PRODUCTS_BY_CATEGORY_SQL = """
SELECT category, COUNT(*) AS count FROM product_info GROUP BY category
"""


def products_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of products in each category."""
    return _table(spark, base_dir, "product_info").groupBy("category").count()
