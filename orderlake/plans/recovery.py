"""Repair of wide lines that the cleansing flow lost because a line and its header came too far apart."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.messages import encode_messages
from orderlake.operators.decode import decode_wide
from orderlake.operators.enrich import enrich_product, enrich_user
from orderlake.plans.cleansing import CleansingFlow, archived_flow, stage_table
from orderlake.plans.cleansing_sql import _BASE_CTES, _WIDE_COLS, _with
from orderlake.schemas import WIDE_COLUMNS, WIDE_FIELDS
from orderlake.session import scratch_path
from orderlake.sources.archive import WIDE_TOPIC
from orderlake.sources.topics import publish_missing

# The repair writes topic partitions of its own, beyond those of the cleansing job.
REPAIR_PRODUCER, REPAIR_PARTITION = "repair-", 1000


def recovered_lines(flow: CleansingFlow) -> DataFrame:
    """Wide rows, with ``event_ts``, of lines that have a header but no wide line.

    The first valid message of an order and of a line counts, however far apart the
    two are.  Lines whose user or product is unknown stay lost.
    """
    sent = F.struct("event_ts", "partition", "offset")
    header, line = ["user_id", "order_status", "create_time"], ["order_id", "product_id", "product_num", "product_price", "detail_amount"]
    headers = flow.valid_orders.groupBy("order_id").agg(F.min_by(F.struct(*header, F.col("event_ts").alias("header_ts")), sent).alias("h"))
    lines = flow.valid_lines.groupBy("detail_id").agg(F.min_by(F.struct(*line, F.col("event_ts").alias("line_ts")), sent).alias("l"))
    lost = lines.select("detail_id", "l.*").join(flow.wide.select("detail_id"), "detail_id", "left_anti")
    pairs = lost.join(headers.select("order_id", "h.*"), "order_id").withColumn("event_ts", F.greatest("header_ts", "line_ts"))
    return enrich_product(enrich_user(pairs, flow.user_info), flow.product_info).select(*WIDE_COLUMNS, "event_ts")


def recover_lost_lines(spark: SparkSession, base_dir: str, broker: str | None = None, topic: str = WIDE_TOPIC) -> DataFrame:
    """Publish the wide rows of lost lines to a stored wide topic and return them.

    ``broker`` is a folder of topics, by default a fresh one under the checkpoint
    root.  Lines that the topic already holds are not published again.
    """
    rows = stage_table(recovered_lines(archived_flow(spark, base_dir)), "recovered-lines")
    path = os.path.join(broker or scratch_path(spark, "repaired-topics"), topic)
    messages = rows.select("detail_id", encode_messages(rows, WIDE_FIELDS).alias("value"))
    publish_missing(messages, "detail_id", decode_wide, path, REPAIR_PRODUCER, REPAIR_PARTITION)
    return rows


LOST_LINE_RECOVERY_SQL = _with(
    [*_BASE_CTES,
     ("first_headers", "SELECT * FROM uo_ranked WHERE rn = 1"),
     ("first_lines", "SELECT * FROM ul_ranked WHERE rn = 1 AND detail_id NOT IN (SELECT detail_id FROM wide)")],
    f"""SELECT {_WIDE_COLS}, event_ts FROM (
  SELECT h.order_id, h.user_id, h.order_status, h.create_time, l.detail_id, l.product_id, l.product_num, l.product_price, l.detail_amount,
    u.user_name, u.user_level, u.city AS user_city, p.product_name, p.category, p.brand, greatest(h.event_ts, l.event_ts) AS event_ts
  FROM first_lines l JOIN first_headers h ON h.order_id = l.order_id JOIN user_info u ON u.user_id = h.user_id
  JOIN product_info p ON p.product_id = l.product_id)""")
