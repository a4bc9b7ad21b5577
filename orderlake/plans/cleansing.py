"""The cleansing flow in batch: archived header and line topics to wide lines.

headers: decode -> validate -> deduplicate ─┐
                                            ├─ ±5 s interval join -> users -> products -> wide lines
lines:   decode -> validate -> deduplicate ─┘

The same operators run inside the streaming job; here they run over whole
archived topics, e.g. to backfill or to audit the live job.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.decode import decode_order_lines, decode_orders, decode_wide, encode_wide
from orderlake.operators.dedup import dedup_order_lines, dedup_orders
from orderlake.operators.enrich import dimension_misses, enrich_product, enrich_user
from orderlake.operators.interval_join import lines_with_header, order_line_interval_join
from orderlake.operators.metrics import order_totals
from orderlake.functions.messages import parse_messages
from orderlake.operators.validate import line_rule, order_rule, valid_order_lines, valid_orders
from orderlake.schemas import LINE_FIELDS, ORDER_FIELDS
from orderlake.session import scratch_path, use_utc
from orderlake.sources.archive import LINE_TOPIC, ORDER_TOPIC, WIDE_TOPIC, read_table, read_topic


def stage_table(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once as Parquet under the checkpoint root and read them back.

    Used for inputs that later stages scan several times: the JSON is parsed
    once, later scans read pruned columns, and the lineage is cut.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


@dataclass
class CleansingFlow:
    """Every stage of the cleansing flow over given raw topics and dimensions.

    Each stage is built once per flow.  With ``staged``, the parsed headers and
    lines, flagged as decoded and valid, are written once (see
    :func:`stage_table`): deduplication reads the valid ones several times,
    and stage counts read the flags.  With ``start`` or ``end``, the flow holds only
    the messages that wide lines of that period depend on.
    """

    raw_orders: DataFrame
    raw_lines: DataFrame
    user_info: DataFrame
    product_info: DataFrame
    ttl_seconds: int = 3600
    lower_seconds: int = 5
    upper_seconds: int = 5
    staged: bool = False
    start: datetime | None = None
    end: datetime | None = None

    def _parsed(self, raw: DataFrame, fields, rule: Column, key: str, name: str) -> DataFrame:
        slack = timedelta(seconds=max(self.lower_seconds, self.upper_seconds))
        parse = lambda messages: parse_messages(messages, fields).withColumn("valid", F.col("decoded") & rule)
        if self.end is not None:
            raw = raw.where(F.col("timestamp") < F.lit(self.end + slack))
        if self.start is None:
            rows = parse(raw)
        else:
            # Whether a message is a repeat depends on all earlier ones with its key.
            since = F.lit(self.start - slack)
            rows = parse(raw.where(F.col("timestamp") >= since))
            rows = stage_table(rows, f"{name}-of-period") if self.staged else rows
            earlier = parse(raw.where(F.col("timestamp") < since)).where("valid")
            rows = rows.unionByName(earlier.join(rows.where("valid").select(key).distinct(), key, "left_semi"))
        return stage_table(rows, name) if self.staged else rows

    @cached_property
    def decoded_orders(self) -> DataFrame:
        return decode_orders(self.raw_orders)

    @cached_property
    def parsed_orders(self) -> DataFrame:
        """Every header message with its fields and ``decoded`` / ``valid`` flags."""
        return self._parsed(self.raw_orders, ORDER_FIELDS, order_rule(), "order_id", "parsed-orders")

    @cached_property
    def valid_orders(self) -> DataFrame:
        return self.parsed_orders.where(F.col("valid")).drop("decoded", "valid")

    @cached_property
    def orders(self) -> DataFrame:
        return dedup_orders(self.valid_orders, self.ttl_seconds)

    @cached_property
    def decoded_lines(self) -> DataFrame:
        return decode_order_lines(self.raw_lines)

    @cached_property
    def parsed_lines(self) -> DataFrame:
        """Every line message with its fields and ``decoded`` / ``valid`` flags."""
        return self._parsed(self.raw_lines, LINE_FIELDS, line_rule(), "detail_id", "parsed-lines")

    @cached_property
    def valid_lines(self) -> DataFrame:
        return self.parsed_lines.where(F.col("valid")).drop("decoded", "valid")

    @cached_property
    def lines(self) -> DataFrame:
        return dedup_order_lines(self.valid_lines, self.ttl_seconds)

    @cached_property
    def joined(self) -> DataFrame:
        return order_line_interval_join(self.orders, self.lines, self.lower_seconds, self.upper_seconds)

    @cached_property
    def with_user(self) -> DataFrame:
        return enrich_user(self.joined, self.user_info)

    @cached_property
    def wide(self) -> DataFrame:
        return enrich_product(self.with_user, self.product_info)


def archived_flow(spark: SparkSession, base_dir: str, start: datetime | None = None, end: datetime | None = None) -> CleansingFlow:
    """The cleansing flow over the archived topics and stored dimensions, whole or for the wide lines of a period."""
    use_utc(spark)
    return CleansingFlow(
        raw_orders=read_topic(spark, base_dir, ORDER_TOPIC),
        raw_lines=read_topic(spark, base_dir, LINE_TOPIC),
        user_info=read_table(spark, base_dir, "user_info"),
        product_info=read_table(spark, base_dir, "product_info"),
        staged=True,
        start=start,
        end=end,
    )


def decoded_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header messages decoded into typed rows (repeats included)."""
    return archived_flow(spark, base_dir).decoded_orders


def decoded_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line messages decoded into typed rows (repeats included)."""
    return archived_flow(spark, base_dir).decoded_lines


def decoded_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide messages decoded into typed rows (repeats and replays included)."""
    use_utc(spark)
    return decode_wide(read_topic(spark, base_dir, WIDE_TOPIC))


def checked_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded headers that pass the header rules."""
    return valid_orders(decoded_orders(spark, base_dir))


def checked_orders_strict_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header rules plus a real ``yyyy-MM-dd HH:mm:ss`` create_time."""
    return valid_orders(archived_flow(spark, base_dir).decoded_orders, strict_time=True)


def checked_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded lines that pass the line rules."""
    return valid_order_lines(decoded_lines(spark, base_dir))


def unique_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid headers with repeats removed (one-hour memory per order_id)."""
    return archived_flow(spark, base_dir).orders


def unique_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lines with repeats removed (one-hour memory per detail_id)."""
    return archived_flow(spark, base_dir).lines


def joined_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header-line pairs within ±5 s of each other."""
    return archived_flow(spark, base_dir).joined


def lines_with_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined lines with their user's name, level and city."""
    return archived_flow(spark, base_dir).with_user


def wide_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide lines: joined lines with user and product attributes."""
    return archived_flow(spark, base_dir).wide


def encoded_wide_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded wide messages re-serialized as camelCase JSON (value, event_ts)."""
    return encode_wide(decoded_wide(spark, base_dir))


def lookup_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """User and product keys the lookups missed, with the joined lines each cost."""
    flow = archived_flow(spark, base_dir)
    return dimension_misses(flow.joined, flow.user_info, flow.product_info)


def line_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's total from its deduplicated lines, headers or not."""
    return order_totals(archived_flow(spark, base_dir).lines)


def _found(joined: DataFrame, user_info: DataFrame, product_info: DataFrame) -> DataFrame:
    """Joined rows flagged with whether their user, and then product, exist.

    Dimension keys are unique, so the left joins keep one row per joined row.
    """
    users = user_info.select("user_id", F.lit(True).alias("user_found"))
    products = product_info.select("product_id", F.lit(True).alias("product_found"))
    return (
        joined.join(users, "user_id", "left")
        .join(products, "product_id", "left")
        .select(
            "detail_id",
            "event_ts",
            F.coalesce("user_found", F.lit(False)).alias("user_found"),
            (F.coalesce("user_found", F.lit(False)) & F.coalesce("product_found", F.lit(False))).alias("both_found"),
        )
    )


def _message_stage_counts(flow_name: str, parsed: DataFrame) -> DataFrame:
    """messages, decoded and valid counts of one topic in a single pass over its flags."""
    counts = parsed.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("decoded").alias("decoded"),
        F.count_if("valid").alias("valid"),
    )
    return counts.select(
        F.lit(flow_name).alias("flow"),
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("row_count")) for s in ("messages", "decoded", "valid")])
        ).alias("s"),
    ).select("flow", "s.stage", "s.row_count")


def _count(flow_name: str, stage: str, rows: DataFrame) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(flow_name).alias("flow"), F.lit(stage).alias("stage"), "row_count"
    )


def stage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows surviving each stage of the cleansing flow: (flow, stage, row_count).

    Flows 'orders' and 'lines' count messages, decoded, valid and
    deduplicated rows; flow 'wide' counts joined rows, rows with a known user
    and rows with a known product too.  Each topic's first three stages come
    from one pass over it; the wide stages from one pass over the joined rows.
    """
    flow = archived_flow(spark, base_dir)
    found = _found(flow.joined, flow.user_info, flow.product_info).agg(
        F.count(F.lit(1)).alias("joined"),
        F.count_if("user_found").alias("with_user"),
        F.count_if("both_found").alias("with_product"),
    )
    wide = found.select(
        F.lit("wide").alias("flow"),
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("row_count")) for s in ("joined", "with_user", "with_product")])
        ).alias("s"),
    ).select("flow", "s.stage", "s.row_count")
    return (
        _message_stage_counts("orders", flow.parsed_orders)
        .unionByName(_count("orders", "deduplicated", flow.orders))
        .unionByName(_message_stage_counts("lines", flow.parsed_lines))
        .unionByName(_count("lines", "deduplicated", flow.lines))
        .unionByName(wide)
    )


def match_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of deduplicated lines that found a header, and of joined lines that
    found their user and then their product.  NULL when a denominator is 0.

    A line counts as matched when it pairs with at least one header; lines
    are identified by (detail_id, their own event_ts).
    """
    flow = archived_flow(spark, base_dir)
    paired = lines_with_header(flow.orders, flow.lines, flow.lower_seconds, flow.upper_seconds)
    line_side = flow.lines.select(F.lit(1).alias("line"), F.lit(0).alias("paired"), *_nulls("joined", "with_user", "with_product"))
    paired_side = paired.select(F.lit(0).alias("line"), F.lit(1).alias("paired"), *_nulls("joined", "with_user", "with_product"))
    found_side = _found(flow.joined, flow.user_info, flow.product_info).select(
        *_nulls("line", "paired"),
        F.lit(1).alias("joined"),
        F.col("user_found").cast("int").alias("with_user"),
        F.col("both_found").cast("int").alias("with_product"),
    )
    totals = line_side.unionByName(paired_side).unionByName(found_side).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("line", "paired", "joined", "with_user", "with_product")]
    )
    return totals.select(
        _rate("paired", "line").alias("line_join_rate"),
        _rate("with_user", "joined").alias("user_match_rate"),
        _rate("with_product", "with_user").alias("product_match_rate"),
    )


def _nulls(*names):
    return [F.lit(None).cast("int").alias(n) for n in names]


def _rate(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den).cast("double"))
