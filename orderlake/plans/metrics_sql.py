"""Reference statements, in DuckDB SQL, for the metric tables and wide-topic reports.

Windows are epoch-aligned buckets of event_ts; stored averages are integer
cents truncated toward zero, divided back to cents.
"""

from __future__ import annotations

from orderlake.plans.cleansing_sql import DECODED_WIDE_SQL, WIDE_LINES_SQL

PAID_WIDE_SQL = f"SELECT * FROM ({DECODED_WIDE_SQL}) WHERE order_status = 2"


def _bucket(seconds: int, col: str = "event_ts") -> str:
    return f"to_timestamp((epoch_us({col}) // {seconds * 1_000_000}) * {seconds})"


def _time_windows(paid_sql: str) -> str:
    parts = []
    for label, seconds in (("1min", 60), ("5min", 300), ("1hour", 3600)):
        parts.append(
            f"""SELECT '{label}' AS window_type, {_bucket(seconds)} AS window_start,
  {_bucket(seconds)} + INTERVAL {seconds} SECOND AS window_end,
  COUNT(*) AS order_count, CAST(SUM(detail_amount) AS DECIMAL(18,2)) AS total_amount,
  {_cents_avg('SUM(detail_amount)', 'COUNT(*)')} AS avg_amount,
  CAST(MAX(detail_amount) AS DECIMAL(18,2)) AS max_amount
FROM ({paid_sql}) WHERE detail_amount IS NOT NULL GROUP BY 2, 3"""
        )
    return "\nUNION ALL\n".join(parts)


def _cents_avg(total: str, count: str) -> str:
    """total / count truncated toward zero to cents, via integer cents."""
    cents = f"CAST({total} * 100 AS BIGINT)"
    return (
        f"CAST(CASE WHEN {count} = 0 THEN NULL WHEN {cents} >= 0 THEN {cents} // {count} "
        f"ELSE -((-{cents}) // {count}) END AS DECIMAL(38,0)) / 100"
    )


def _cast_money(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(18,2))"


TIME_WINDOWS_SQL = f"""SELECT window_type, window_start, window_end, order_count, total_amount,
  {_cast_money('avg_amount')} AS avg_amount, max_amount FROM ({_time_windows(PAID_WIDE_SQL)})"""


def _top_sql(paid_sql: str, name: str, n: int, with_order_count: bool) -> str:
    oc = ", COUNT(*) AS order_count" if with_order_count else ""
    oc_out = ", order_count" if with_order_count else ""
    return f"""SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, {name}, sales_count, sales_amount{oc_out} FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY sales_amount DESC, {name}) AS rank FROM (
    SELECT {_bucket(300)} AS window_start, {_bucket(300)} + INTERVAL 300 SECOND AS window_end, {name},
      CAST(COALESCE(SUM(product_num), 0) AS BIGINT) AS sales_count,
      CAST(SUM(detail_amount) AS DECIMAL(18,2)) AS sales_amount{oc}
    FROM ({paid_sql}) WHERE {name} IS NOT NULL AND detail_amount IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= {n}"""


CATEGORY_TOP_SQL = _top_sql(PAID_WIDE_SQL, "category", 10, True)
BRAND_TOP_SQL = _top_sql(PAID_WIDE_SQL, "brand", 20, False)

USER_LEVEL_SQL = f"""SELECT window_start, window_end, user_level, user_count, order_count, total_amount,
  CAST({_cents_avg('total_amount', 'user_count')} AS DECIMAL(18,2)) AS avg_amount_per_user FROM (
  SELECT {_bucket(300)} AS window_start, {_bucket(300)} + INTERVAL 300 SECOND AS window_end, user_level,
    COUNT(DISTINCT user_id) AS user_count, COUNT(*) AS order_count,
    CAST(SUM(detail_amount) AS DECIMAL(18,2)) AS total_amount
  FROM ({PAID_WIDE_SQL}) WHERE user_level IS NOT NULL AND detail_amount IS NOT NULL GROUP BY 1, 2, 3)"""

CITY_SQL = f"""SELECT {_bucket(300)} AS window_start, {_bucket(300)} + INTERVAL 300 SECOND AS window_end,
  user_city AS city, COUNT(*) AS order_count, CAST(SUM(detail_amount) AS DECIMAL(18,2)) AS total_amount
FROM ({PAID_WIDE_SQL}) WHERE user_city IS NOT NULL AND detail_amount IS NOT NULL GROUP BY 1, 2, 3"""

_WIDE_PAID_FROM_ORDERS = f"SELECT * FROM ({WIDE_LINES_SQL}) WHERE order_status = 2"

BACKFILL_TIME_WINDOWS_SQL = f"""SELECT window_type, window_start, window_end, order_count, total_amount,
  {_cast_money('avg_amount')} AS avg_amount, max_amount FROM ({_time_windows(_WIDE_PAID_FROM_ORDERS)})"""

LATEST_CATEGORY_TOP_FROM_ORDERS_SQL = f"""WITH t AS ({_top_sql(_WIDE_PAID_FROM_ORDERS, 'category', 10, True)})
SELECT window_start, rank, category, sales_amount, sales_count FROM t
WHERE window_end = (SELECT MAX(window_end) FROM t) ORDER BY rank"""

WIDE_KPIS_SQL = f"""WITH m AS (
  SELECT window_start, order_count, total_amount, avg_amount FROM ({TIME_WINDOWS_SQL}) WHERE window_type = '1min'
), d AS (
  SELECT
    SUM(CASE WHEN CAST(window_start AT TIME ZONE 'UTC' AS DATE) = DATE '2026-03-14' THEN order_count END) AS t,
    SUM(CASE WHEN CAST(window_start AT TIME ZONE 'UTC' AS DATE) = DATE '2026-03-14' THEN total_amount END) AS s,
    AVG(CASE WHEN CAST(window_start AT TIME ZONE 'UTC' AS DATE) = DATE '2026-03-14' THEN avg_amount END) AS a,
    SUM(CASE WHEN CAST(window_start AT TIME ZONE 'UTC' AS DATE) = DATE '2026-03-13' THEN order_count END) AS y
  FROM m
)
SELECT CAST(COALESCE(t, 0) AS BIGINT) AS total_orders, CAST(COALESCE(s, 0) AS DECIMAL(18,2)) AS total_sales,
  CAST(a AS DOUBLE) AS avg_order_price,
  CAST(CASE WHEN y IS NULL OR y = 0 THEN NULL
       ELSE ROUND((CAST(COALESCE(t, 0) AS DECIMAL(38,2)) - y) * 100 / CAST(y AS DECIMAL(38,2)), 2) END AS DOUBLE) AS growth_rate
FROM d"""

USER_INFO_SQL = "SELECT user_id, user_name, user_level, register_time, city FROM user_info"
PRODUCT_INFO_SQL = "SELECT product_id, product_name, category, brand, price FROM product_info"

HOT_PRODUCTS_SQL = f"""SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, product_id, product_name, category,
  brand, sales_count, sales_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY sales_amount DESC, product_id) AS rank FROM (
    SELECT {_bucket(300)} AS window_start, {_bucket(300)} + INTERVAL 300 SECOND AS window_end, product_id,
      MIN(product_name) AS product_name, MIN(category) AS category, MIN(brand) AS brand,
      CAST(COALESCE(SUM(product_num), 0) AS BIGINT) AS sales_count,
      CAST(SUM(detail_amount) AS DECIMAL(18,2)) AS sales_amount
    FROM ({PAID_WIDE_SQL}) WHERE product_id IS NOT NULL AND detail_amount IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 10"""

CATEGORY_HOURLY_TREND_SQL = f"""SELECT {_bucket(3600)} AS window_start, category, COUNT(*) AS order_count,
  CAST(COALESCE(SUM(product_num), 0) AS BIGINT) AS sales_count, CAST(SUM(detail_amount) AS DECIMAL(18,2)) AS sales_amount
FROM ({PAID_WIDE_SQL}) WHERE category IS NOT NULL AND detail_amount IS NOT NULL GROUP BY 1, 2"""
