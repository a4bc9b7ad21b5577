"""Reference statements, in DuckDB SQL, for the cleansing flow's stages.

They state what each stage returns over the archived topics and dimensions,
registered as views under their table names, and serve as independent checks
of the Spark plans in ``cleansing.py``.  Deduplication is stated as a walk
along "next row at least an hour later" pointers.
"""

from __future__ import annotations

from orderlake.schemas import LINE_FIELDS, ORDER_FIELDS, WIDE_FIELDS


def _field_sql(wire: str, name: str, kind: str) -> str:
    text = f"json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.{wire}')"
    number = f"TRY_CAST({text} AS DECIMAL(38,18))"
    if kind == "int":
        return f"CASE WHEN {number} = floor({number}) THEN TRY_CAST({number} AS INTEGER) END AS {name}"
    if kind == "money":
        return f"CAST(ROUND({number}, 2) AS DECIMAL(18,2)) AS {name}"
    return f"{text} AS {name}"


def decode_sql(topic: str, fields, keep_envelope: bool = True) -> str:
    columns = ", ".join(_field_sql(*f) for f in fields)
    envelope = ', "partition", "offset"' if keep_envelope else ""
    return (
        f'SELECT {columns}, "timestamp" AS event_ts{envelope} FROM {topic} '
        "WHERE CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT'"
    )


_PRESENT = "COALESCE(length({c}) > 0, false)"


def _present(*cols: str) -> str:
    return " AND ".join(_PRESENT.format(c=c) for c in cols)


VALID_ORDERS_RULE = (
    _present("order_id", "user_id", "create_time")
    + " AND COALESCE(order_status BETWEEN 1 AND 3, false)"
    + " AND COALESCE(total_amount > 0 AND total_amount < 99999, false)"
)
STRICT_TIME_RULE = (
    "COALESCE(regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')"
    " AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)"
)
VALID_LINES_RULE = (
    _present("detail_id", "order_id", "product_id")
    + " AND COALESCE(product_num > 0, false) AND COALESCE(product_price > 0, false)"
    + " AND COALESCE(detail_amount > 0, false)"
)


def _dedup_ctes(prefix: str, source: str, key: str) -> list[tuple[str, str]]:
    """CTEs ending in ``{prefix}_kept``: first row per key, then each row at least an hour after the last kept."""
    return [
        (
            f"{prefix}_ranked",
            f'SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY event_ts, "partition", "offset") AS rn FROM {source}',
        ),
        (
            f"{prefix}_next",
            f"SELECT a.{key} AS k, a.rn, MIN(b.rn) AS next_rn FROM {prefix}_ranked a JOIN {prefix}_ranked b "
            f"ON a.{key} = b.{key} AND b.event_ts >= a.event_ts + INTERVAL 1 HOUR GROUP BY a.{key}, a.rn",
        ),
        (
            f"{prefix}_chain",
            f"SELECT {key} AS k, rn FROM {prefix}_ranked WHERE rn = 1 "
            f"UNION ALL SELECT n.k, n.next_rn FROM {prefix}_chain c JOIN {prefix}_next n ON n.k = c.k AND n.rn = c.rn",
        ),
        (
            f"{prefix}_kept",
            f"SELECT r.* EXCLUDE (rn) FROM {prefix}_ranked r JOIN {prefix}_chain c ON r.{key} = c.k AND r.rn = c.rn",
        ),
    ]


def _with(ctes: list[tuple[str, str]], body: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(f"{n} AS ({s})" for n, s in ctes) + "\n" + body


_BASE_CTES = [
    ("decoded_orders", decode_sql("order_msgs", ORDER_FIELDS)),
    ("valid_orders", f"SELECT * FROM decoded_orders WHERE {VALID_ORDERS_RULE}"),
    ("decoded_lines", decode_sql("line_msgs", LINE_FIELDS)),
    ("valid_lines", f"SELECT * FROM decoded_lines WHERE {VALID_LINES_RULE}"),
    *_dedup_ctes("uo", "valid_orders", "order_id"),
    *_dedup_ctes("ul", "valid_lines", "detail_id"),
    (
        "joined",
        "SELECT h.order_id, h.user_id, h.order_status, h.create_time, l.detail_id, l.product_id, l.product_num, "
        "l.product_price, l.detail_amount, greatest(h.event_ts, l.event_ts) AS event_ts, l.event_ts AS line_ts "
        "FROM uo_kept h JOIN ul_kept l ON h.order_id = l.order_id "
        "AND l.event_ts BETWEEN h.event_ts - INTERVAL 5 SECOND AND h.event_ts + INTERVAL 5 SECOND",
    ),
    (
        "with_user",
        "SELECT j.*, u.user_name, u.user_level, u.city AS user_city FROM joined j JOIN user_info u ON j.user_id = u.user_id",
    ),
    (
        "wide",
        "SELECT w.*, p.product_name, p.category, p.brand FROM with_user w JOIN product_info p ON w.product_id = p.product_id",
    ),
]

_JOINED_COLS = (
    "order_id, user_id, order_status, create_time, detail_id, product_id, product_num, product_price, detail_amount"
)
_WIDE_COLS = _JOINED_COLS + ", user_name, user_level, user_city, product_name, category, brand"

DECODED_ORDERS_SQL = decode_sql("order_msgs", ORDER_FIELDS)
DECODED_LINES_SQL = decode_sql("line_msgs", LINE_FIELDS)
DECODED_WIDE_SQL = decode_sql("wide_msgs", WIDE_FIELDS, keep_envelope=False)
VALID_ORDERS_SQL = f"SELECT * FROM ({DECODED_ORDERS_SQL}) WHERE {VALID_ORDERS_RULE}"
VALID_ORDERS_STRICT_TIME_SQL = f"SELECT * FROM ({DECODED_ORDERS_SQL}) WHERE {VALID_ORDERS_RULE} AND {STRICT_TIME_RULE}"
VALID_LINES_SQL = f"SELECT * FROM ({DECODED_LINES_SQL}) WHERE {VALID_LINES_RULE}"
UNIQUE_ORDERS_SQL = _with(_BASE_CTES, "SELECT * FROM uo_kept")
UNIQUE_LINES_SQL = _with(_BASE_CTES, "SELECT * FROM ul_kept")
ORDER_TOTALS_SQL = _with(
    _BASE_CTES,
    "SELECT order_id, CAST(SUM(detail_amount) AS DECIMAL(18,2)) AS total_amount, COUNT(*) AS line_count "
    "FROM ul_kept GROUP BY order_id",
)
JOINED_LINES_SQL = _with(_BASE_CTES, f"SELECT {_JOINED_COLS}, event_ts FROM joined")
LINES_WITH_USER_SQL = _with(_BASE_CTES, f"SELECT {_JOINED_COLS}, user_name, user_level, user_city, event_ts FROM with_user")
WIDE_LINES_SQL = _with(_BASE_CTES, f"SELECT {_WIDE_COLS}, event_ts FROM wide")
PUBLISHED_WIDE_SQL = _with(_BASE_CTES, f"SELECT {_WIDE_COLS} FROM wide")
DIMENSION_MISSES_SQL = _with(
    _BASE_CTES,
    "SELECT 'user' AS dimension, user_id AS key, COUNT(*) AS line_count FROM joined "
    "WHERE user_id NOT IN (SELECT user_id FROM user_info) GROUP BY user_id "
    "UNION ALL SELECT 'product', product_id, COUNT(*) FROM with_user "
    "WHERE product_id NOT IN (SELECT product_id FROM product_info) GROUP BY product_id",
)
STAGE_COUNTS_SQL = _with(
    _BASE_CTES,
    """SELECT 'orders' AS flow, 'messages' AS stage, COUNT(*) AS row_count FROM order_msgs
UNION ALL SELECT 'orders', 'decoded', COUNT(*) FROM decoded_orders
UNION ALL SELECT 'orders', 'valid', COUNT(*) FROM valid_orders
UNION ALL SELECT 'orders', 'deduplicated', COUNT(*) FROM uo_kept
UNION ALL SELECT 'lines', 'messages', COUNT(*) FROM line_msgs
UNION ALL SELECT 'lines', 'decoded', COUNT(*) FROM decoded_lines
UNION ALL SELECT 'lines', 'valid', COUNT(*) FROM valid_lines
UNION ALL SELECT 'lines', 'deduplicated', COUNT(*) FROM ul_kept
UNION ALL SELECT 'wide', 'joined', COUNT(*) FROM joined
UNION ALL SELECT 'wide', 'with_user', COUNT(*) FROM with_user
UNION ALL SELECT 'wide', 'with_product', COUNT(*) FROM wide""",
)
MATCH_RATES_SQL = _with(
    _BASE_CTES,
    """SELECT
  (SELECT COUNT(*) FROM (SELECT DISTINCT detail_id, line_ts FROM joined))::DOUBLE / NULLIF((SELECT COUNT(*) FROM ul_kept), 0) AS line_join_rate,
  (SELECT COUNT(*) FROM with_user)::DOUBLE / NULLIF((SELECT COUNT(*) FROM joined), 0) AS user_match_rate,
  (SELECT COUNT(*) FROM wide)::DOUBLE / NULLIF((SELECT COUNT(*) FROM with_user), 0) AS product_match_rate""",
)
