"""Messages that never became a wide line, with the stage of the cleansing flow that lost each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators.interval_join import header_line_pairs
from orderlake.plans.cleansing import CleansingFlow, archived_flow, stage_table
from orderlake.plans.cleansing_sql import _BASE_CTES, _with

_PLACE = ["partition", "offset"]


def _fates(flow: CleansingFlow, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every header-line pair by the keys and times of both, and whether its user and product are known."""
    users = flow.user_info.select("user_id", F.lit(True).alias("user_found"))
    products = flow.product_info.select("product_id", F.lit(True).alias("product_found"))
    pairs = header_line_pairs(orders, lines, flow.lower_seconds, flow.upper_seconds)
    found = pairs.join(users, "user_id", "left").join(products, "product_id", "left")
    user = F.coalesce("user_found", F.lit(False))
    return found.select("order_id", "header_ts", "detail_id", "line_ts", user.alias("user_found"),
                        (user & F.coalesce("product_found", F.lit(False))).alias("both_found"))


def _nearest_gaps(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``topic, partition, offset, gap_us``: microseconds to the nearest message of the other topic with the same order.

    Both topics are sorted together by order and time, once in each direction, so
    that the work stays in line with an order's messages however many it has.
    """
    side = lambda rows, topic: rows.select(F.lit(topic).alias("topic"), *_PLACE, "order_id", F.unix_micros("event_ts").alias("us"))
    both = side(orders, "orders").unionByName(side(lines, "lines"))

    def other(descending: bool) -> Column:
        order = [F.desc(c) if descending else F.asc(c) for c in ("us", "topic", *_PLACE)]
        before = Window.partitionBy("order_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        last = lambda topic: F.last(F.when(F.col("topic") == topic, F.col("us")), ignorenulls=True).over(before)
        return F.abs(F.col("us") - F.when(F.col("topic") == "orders", last("lines")).otherwise(last("orders")))

    return both.select("topic", *_PLACE, other(False).alias("since"), other(True).alias("until")).select(
        "topic", *_PLACE, F.least("since", "until").alias("gap_us"))


def lost_messages(flow: CleansingFlow) -> DataFrame:
    """One row per header or line message that no wide line comes from.

    Columns: topic ('orders' or 'lines'), partition, offset, event_ts, order_id (NULL if
    undecodable), reason, nearest_gap_us and the message's value.  ``reason`` is the
    first stage that the message did not pass: undecodable, invalid, repeated,
    unjoined, unknown_user or unknown_product.  For unjoined messages,
    ``nearest_gap_us`` is the distance in time to the nearest deduplicated message
    of the other topic for the same order, to tune the join interval by.  Copies
    with one partition and offset are one message.
    """
    orders, lines = stage_table(flow.orders, "unique-orders"), stage_table(flow.lines, "unique-lines")
    fates = stage_table(_fates(flow, orders, lines), "line-fates")
    gaps = _nearest_gaps(orders, lines)
    sources = [
        ("orders", flow.parsed_orders, flow.raw_orders, orders, "order_id", "header_ts"),
        ("lines", flow.parsed_lines, flow.raw_lines, lines, "detail_id", "line_ts"),
    ]
    found = []
    for topic, parsed, raw, unique, key, time in sources:
        # After deduplication, key and time name one message.
        fate = fates.groupBy(key, F.col(time).alias("event_ts")).agg(F.max("user_found").alias("user_found"), F.max("both_found").alias("both_found"))
        passed = unique.select(*_PLACE, key, "event_ts").join(fate, [key, "event_ts"], "left").select(
            *_PLACE, F.lit(True).alias("kept"), "user_found", "both_found")
        once = parsed.select(*_PLACE, "event_ts", "order_id", "decoded", "valid").dropDuplicates(_PLACE)
        reason = (
            F.when(~F.col("decoded"), "undecodable").when(~F.col("valid"), "invalid").when(F.col("kept").isNull(), "repeated")
            .when(F.col("user_found").isNull(), "unjoined").when(~F.col("user_found"), "unknown_user")
            .when(~F.col("both_found"), "unknown_product"))
        lost = once.join(passed, _PLACE, "left").withColumn("reason", reason).where(F.col("reason").isNotNull())
        near = gaps.where(F.col("topic") == topic).drop("topic")
        values = raw.select(*_PLACE, "value").dropDuplicates(_PLACE)
        found.append(lost.join(near, _PLACE, "left").join(values, _PLACE).select(
            F.lit(topic).alias("topic"), *_PLACE, "event_ts", "order_id", "reason",
            F.when(F.col("reason") == "unjoined", F.col("gap_us")).alias("nearest_gap_us"), "value"))
    return found[0].unionByName(found[1])


def cleansing_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived header and line messages that the cleansing flow lost, and why."""
    return lost_messages(archived_flow(spark, base_dir))


def _lost_sql(topic: str, table: str, decoded: str, valid: str, kept: str, other: str, side: str) -> str:
    same = 'x."partition" = m."partition" AND x."offset" = m."offset"'
    return f"""SELECT '{topic}' AS topic, "partition", "offset", event_ts, order_id, reason,
  CASE WHEN reason = 'unjoined' THEN (SELECT min(abs(epoch_us(o.event_ts) - epoch_us(r.event_ts))) FROM {other} o WHERE o.order_id = r.order_id) END AS nearest_gap_us, value
FROM (
  SELECT m."partition", m."offset", m."timestamp" AS event_ts, (SELECT any_value(order_id) FROM {decoded} x WHERE {same}) AS order_id, value,
    CASE WHEN NOT EXISTS (FROM {decoded} x WHERE {same}) THEN 'undecodable' WHEN NOT EXISTS (FROM {valid} x WHERE {same}) THEN 'invalid'
      WHEN NOT EXISTS (FROM {kept} x WHERE {same}) THEN 'repeated'
      WHEN NOT EXISTS (FROM pairs x WHERE x.{side}_partition = m."partition" AND x.{side}_offset = m."offset") THEN 'unjoined'
      WHEN NOT EXISTS (FROM pairs x WHERE user_found AND x.{side}_partition = m."partition" AND x.{side}_offset = m."offset") THEN 'unknown_user'
      WHEN NOT EXISTS (FROM pairs x WHERE user_found AND product_found AND x.{side}_partition = m."partition" AND x.{side}_offset = m."offset") THEN 'unknown_product' END AS reason
  FROM (SELECT DISTINCT value, "partition", "offset", "timestamp" FROM {table}) m) r
WHERE reason IS NOT NULL"""


LOST_MESSAGES_SQL = _with(
    [*_BASE_CTES, (
        "pairs",
        'SELECT h."partition" AS h_partition, h."offset" AS h_offset, l."partition" AS l_partition, l."offset" AS l_offset, '
        "h.user_id IN (SELECT user_id FROM user_info) AS user_found, l.product_id IN (SELECT product_id FROM product_info) AS product_found "
        "FROM uo_kept h JOIN ul_kept l ON h.order_id = l.order_id "
        "AND l.event_ts BETWEEN h.event_ts - INTERVAL 5 SECOND AND h.event_ts + INTERVAL 5 SECOND")],
    _lost_sql("orders", "order_msgs", "decoded_orders", "valid_orders", "uo_kept", "ul_kept", "h")
    + "\nUNION ALL\n" + _lost_sql("lines", "line_msgs", "decoded_lines", "valid_lines", "ul_kept", "uo_kept", "l"))
