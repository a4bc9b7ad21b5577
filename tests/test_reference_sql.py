"""Each query against its reference statement in DuckDB SQL, over the same tables."""

import pytest

from tables import data_root, duck_for
from compare import assert_same_rows
from orderlake.plans import cleansing, cleansing_sql, customers, dashboard, feeds, losses, metrics, metrics_sql, recovery, sales, stores
from orderlake.streaming import cleansing_job, topic_archive

# (label, query function, reference SQL, rows ordered)
CASES = [
    ("decode_orders", cleansing.decoded_orders, cleansing_sql.DECODED_ORDERS_SQL, False),
    ("decode_lines", cleansing.decoded_lines, cleansing_sql.DECODED_LINES_SQL, False),
    ("decode_wide", cleansing.decoded_wide, cleansing_sql.DECODED_WIDE_SQL, False),
    ("valid_orders", cleansing.checked_orders, cleansing_sql.VALID_ORDERS_SQL, False),
    ("valid_orders_strict", cleansing.checked_orders_strict_time, cleansing_sql.VALID_ORDERS_STRICT_TIME_SQL, False),
    ("valid_lines", cleansing.checked_lines, cleansing_sql.VALID_LINES_SQL, False),
    ("unique_orders", cleansing.unique_orders, cleansing_sql.UNIQUE_ORDERS_SQL, False),
    ("unique_lines", cleansing.unique_lines, cleansing_sql.UNIQUE_LINES_SQL, False),
    ("order_totals", cleansing.line_order_totals, cleansing_sql.ORDER_TOTALS_SQL, False),
    ("joined", cleansing.joined_lines, cleansing_sql.JOINED_LINES_SQL, False),
    ("with_user", cleansing.lines_with_user, cleansing_sql.LINES_WITH_USER_SQL, False),
    ("wide", cleansing.wide_lines, cleansing_sql.WIDE_LINES_SQL, False),
    ("misses", cleansing.lookup_misses, cleansing_sql.DIMENSION_MISSES_SQL, False),
    ("stage_counts", cleansing.stage_counts, cleansing_sql.STAGE_COUNTS_SQL, False),
    ("match_rates", cleansing.match_rates, cleansing_sql.MATCH_RATES_SQL, False),
    ("paid_wide", metrics.paid_wide, metrics_sql.PAID_WIDE_SQL, False),
    ("time_windows", metrics.time_windows, metrics_sql.TIME_WINDOWS_SQL, False),
    ("category_top", metrics.category_ranking, metrics_sql.CATEGORY_TOP_SQL, False),
    ("brand_top", metrics.brand_ranking, metrics_sql.BRAND_TOP_SQL, False),
    ("user_level", metrics.user_level_spend, metrics_sql.USER_LEVEL_SQL, False),
    ("city", metrics.city_spend, metrics_sql.CITY_SQL, False),
    ("hot_products", metrics.hot_products, metrics_sql.HOT_PRODUCTS_SQL, False),
    ("category_hourly_trend", metrics.category_hourly_trend, metrics_sql.CATEGORY_HOURLY_TREND_SQL, False),
    ("latest_category_top_from_orders", metrics.latest_category_top_from_orders,
     metrics_sql.LATEST_CATEGORY_TOP_FROM_ORDERS_SQL, True),
    ("wide_kpis", metrics.dashboard_kpis_from_wide, metrics_sql.WIDE_KPIS_SQL, False),
    ("today_order_count", dashboard.today_order_count, dashboard.TODAY_ORDER_COUNT_SQL, False),
    ("today_sales", dashboard.today_sales, dashboard.TODAY_SALES_SQL, False),
    ("today_avg_order_price", dashboard.today_avg_order_price, dashboard.TODAY_AVG_ORDER_PRICE_SQL, False),
    ("daily_order_growth", dashboard.daily_order_growth, dashboard.DAILY_ORDER_GROWTH_SQL, False),
    ("hourly_sales_growth", dashboard.hourly_sales_growth, dashboard.HOURLY_SALES_GROWTH_SQL, False),
    ("current_order_rate", dashboard.current_order_rate, dashboard.CURRENT_ORDER_RATE_SQL, True),
    ("sales_trend", dashboard.sales_trend, dashboard.SALES_TREND_SQL, False),
    ("order_trend_last_hour", dashboard.order_trend_last_hour, dashboard.ORDER_TREND_LAST_HOUR_SQL, False),
    ("resampled_order_trend", dashboard.resampled_order_trend, dashboard.RESAMPLED_ORDER_TREND_SQL, True),
    ("resampled_minute_trend", dashboard.resampled_minute_trend, dashboard.RESAMPLED_MINUTE_TREND_SQL, True),
    ("recent_minute_details", dashboard.recent_minute_details, dashboard.RECENT_MINUTE_DETAILS_SQL, False),
    ("category_sales_last_hour", dashboard.category_sales_last_hour, dashboard.CATEGORY_SALES_LAST_HOUR_SQL, True),
    ("latest_category_ranking", dashboard.latest_category_ranking, dashboard.LATEST_CATEGORY_RANKING_SQL, True),
    ("latest_brand_ranking", dashboard.latest_brand_ranking, dashboard.LATEST_BRAND_RANKING_SQL, True),
    ("latest_user_level_spend", dashboard.latest_user_level_spend, dashboard.LATEST_USER_LEVEL_SPEND_SQL, False),
    ("top_cities_last_6h", dashboard.top_cities_last_6h, dashboard.TOP_CITIES_LAST_6H_SQL, True),
    ("top_cities_today", dashboard.top_cities_today, dashboard.TOP_CITIES_TODAY_SQL, True),
    ("low_order_rate_alerts", dashboard.low_order_rate_alerts, dashboard.LOW_ORDER_RATE_ALERTS_SQL, True),
    ("table_freshness", dashboard.table_freshness, dashboard.TABLE_FRESHNESS_SQL, False),
    ("weekly_volume", dashboard.weekly_volume, dashboard.WEEKLY_VOLUME_SQL, True),
    ("recent_time_windows", dashboard.recent_time_windows, dashboard.RECENT_TIME_WINDOWS_SQL, False),
    ("recent_minute_windows", dashboard.recent_minute_windows, dashboard.RECENT_MINUTE_WINDOWS_SQL, False),
    ("user_level_history", dashboard.user_level_history, dashboard.USER_LEVEL_HISTORY_SQL, False),
    ("table_row_counts", dashboard.table_row_counts, dashboard.TABLE_ROW_COUNTS_SQL, False),
    ("users_by_level", dashboard.users_by_level, dashboard.USERS_BY_LEVEL_SQL, True),
    ("top_user_cities", dashboard.top_user_cities, dashboard.TOP_USER_CITIES_SQL, True),
    ("products_by_category", dashboard.products_by_category, dashboard.PRODUCTS_BY_CATEGORY_SQL, False),
    ("metric_store_reconciliation", dashboard.metric_store_reconciliation,
     dashboard.METRIC_STORE_RECONCILIATION_SQL, False),
    ("repeated_time_windows", dashboard.repeated_time_windows, dashboard.REPEATED_TIME_WINDOWS_SQL, False),
    ("daily_sales_summary", sales.daily_sales_summary, sales.DAILY_SALES_SUMMARY_SQL, False),
    ("order_amount_mismatches", sales.order_amount_mismatches, sales.ORDER_AMOUNT_MISMATCHES_SQL, False),
    ("order_payment_funnel", sales.order_payment_funnel, sales.ORDER_PAYMENT_FUNNEL_SQL, False),
    ("user_spending_profile", sales.user_spending_profile, sales.USER_SPENDING_PROFILE_SQL, False),
    ("clean_metric_store", stores.clean_metric_store, stores.METRIC_STORE_CLEANUP_SQL, False),
    ("dashboard_from_metrics_job", stores.dashboard_from_metrics_job, stores.DASHBOARD_PANELS_SQL, False),
    ("lost_messages", losses.cleansing_losses, losses.LOST_MESSAGES_SQL, False),
    ("published_wide_topic", cleansing_job.publish_wide_topic, cleansing_sql.PUBLISHED_WIDE_SQL, False),
    ("lost_line_recovery", recovery.recover_lost_lines, recovery.LOST_LINE_RECOVERY_SQL, False),
    ("topic_archive", topic_archive.archive_topics, topic_archive.TOPIC_ARCHIVE_SQL, False),
    ("buyer_retention", customers.buyer_retention, customers.BUYER_RETENTION_SQL, False),
    ("products_bought_together", customers.products_bought_together, customers.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    ("product_demand_forecast", customers.product_demand_forecast, customers.PRODUCT_DEMAND_SQL, False),
    ("topic_lateness", feeds.topic_lateness, feeds.TOPIC_LATENESS_SQL, False),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_root() / request.param


@pytest.mark.parametrize("label,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference(spark, folder, label, query, sql, ordered):
    got = query(spark, str(folder)).collect()
    con = duck_for(folder)
    want = con.execute(sql).fetchall()
    assert_same_rows(got, want, ordered=ordered, label=label)
