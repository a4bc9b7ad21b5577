"""Declared schemas of the warehouse.

Topics carry one JSON object per message with camelCase field names; inside
the warehouse every column is snake_case.  Nothing is inferred: the decoders
bind each message to the field lists below.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
STORED_AVG = T.DecimalType(10, 2)

# Envelope of an archived or live topic message.
ENVELOPE = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# (wire name, column name, kind) where kind is "text", "int" or "money".
ORDER_FIELDS = [
    ("orderId", "order_id", "text"),
    ("userId", "user_id", "text"),
    ("orderStatus", "order_status", "int"),
    ("totalAmount", "total_amount", "money"),
    ("createTime", "create_time", "text"),
    ("payTime", "pay_time", "text"),
]

LINE_FIELDS = [
    ("detailId", "detail_id", "text"),
    ("orderId", "order_id", "text"),
    ("productId", "product_id", "text"),
    ("productNum", "product_num", "int"),
    ("productPrice", "product_price", "money"),
    ("detailAmount", "detail_amount", "money"),
]

WIDE_FIELDS = [
    ("orderId", "order_id", "text"),
    ("userId", "user_id", "text"),
    ("orderStatus", "order_status", "int"),
    ("createTime", "create_time", "text"),
    ("detailId", "detail_id", "text"),
    ("productId", "product_id", "text"),
    ("productNum", "product_num", "int"),
    ("productPrice", "product_price", "money"),
    ("detailAmount", "detail_amount", "money"),
    ("userName", "user_name", "text"),
    ("userLevel", "user_level", "int"),
    ("userCity", "user_city", "text"),
    ("productName", "product_name", "text"),
    ("category", "category", "text"),
    ("brand", "brand", "text"),
]

# Columns of a header-line pair produced by the interval join.
JOINED_COLUMNS = [
    "order_id",
    "user_id",
    "order_status",
    "create_time",
    "detail_id",
    "product_id",
    "product_num",
    "product_price",
    "detail_amount",
]

WIDE_COLUMNS = [name for _, name, _ in WIDE_FIELDS]

USER_INFO = T.StructType(
    [
        T.StructField("user_id", T.StringType(), False),
        T.StructField("user_name", T.StringType(), False),
        T.StructField("user_level", T.IntegerType(), False),
        T.StructField("register_time", T.TimestampType(), False),
        T.StructField("city", T.StringType(), False),
    ]
)

PRODUCT_INFO = T.StructType(
    [
        T.StructField("product_id", T.StringType(), False),
        T.StructField("product_name", T.StringType(), False),
        T.StructField("category", T.StringType(), False),
        T.StructField("brand", T.StringType(), False),
        T.StructField("price", T.DecimalType(10, 2), False),
    ]
)

# Metric tables: column order as stored; every table also carries create_time.
TIME_WINDOW_COLUMNS = [
    "window_type",
    "window_start",
    "window_end",
    "order_count",
    "total_amount",
    "avg_amount",
    "max_amount",
]
CATEGORY_TOP_COLUMNS = [
    "window_start",
    "window_end",
    "rank",
    "category",
    "sales_count",
    "sales_amount",
    "order_count",
]
USER_LEVEL_COLUMNS = [
    "window_start",
    "window_end",
    "user_level",
    "user_count",
    "order_count",
    "total_amount",
    "avg_amount_per_user",
]
CITY_COLUMNS = ["window_start", "window_end", "city", "order_count", "total_amount"]
BRAND_TOP_COLUMNS = [
    "window_start",
    "window_end",
    "rank",
    "brand",
    "sales_count",
    "sales_amount",
]

# Stored metric tables, their columns and the sort key inside a day partition.
METRIC_TABLES = {
    "metrics_time_window": (TIME_WINDOW_COLUMNS, ["window_type", "window_start"]),
    "metrics_category_top": (CATEGORY_TOP_COLUMNS, ["window_start", "rank"]),
    "metrics_user_level": (USER_LEVEL_COLUMNS, ["window_start", "user_level"]),
    "metrics_city": (CITY_COLUMNS, ["window_start", "city"]),
    "metrics_brand_top": (BRAND_TOP_COLUMNS, ["window_start", "rank"]),
}

STATUS_PENDING, STATUS_PAID, STATUS_CANCELLED = 1, 2, 3
