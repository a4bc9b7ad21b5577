"""Dimension lookups: users and products, with their misses.

Lookups are inner equi-joins on exact keys (case and spaces count).  Spark
broadcasts a dimension only when its measured size is under the session's
broadcast threshold; a larger dimension is joined by shuffle, and adaptive
execution splits the partitions of hot keys (a promoted product, a busy user).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.schemas import JOINED_COLUMNS, WIDE_COLUMNS


def user_lookup(user_info: DataFrame) -> DataFrame:
    return user_info.select(
        "user_id", "user_name", "user_level", F.col("city").alias("user_city")
    )


def product_lookup(product_info: DataFrame) -> DataFrame:
    return product_info.select("product_id", "product_name", "category", "brand")


def enrich_user(joined: DataFrame, user_info: DataFrame) -> DataFrame:
    """Add user_name, user_level and user_city; rows with an unknown user are dropped."""
    out = joined.join(user_lookup(user_info), "user_id", "inner")
    return out.select(*JOINED_COLUMNS, "user_name", "user_level", "user_city", "event_ts")


def enrich_product(with_user: DataFrame, product_info: DataFrame) -> DataFrame:
    """Add product_name, category and brand; rows with an unknown product are dropped."""
    out = with_user.join(product_lookup(product_info), "product_id", "inner")
    return out.select(*WIDE_COLUMNS, "event_ts")


def dimension_misses(joined: DataFrame, user_info: DataFrame, product_info: DataFrame) -> DataFrame:
    """Keys the lookups failed to find, with the joined lines each one cost.

    Products are only checked for rows whose user was found, as the lookups
    run in that order.  Columns: dimension ('user' or 'product'), key,
    line_count.  One pass: each joined row is flagged by left joins to the
    distinct dimension keys, and the misses are counted in one aggregation.
    """
    users = user_info.select("user_id").distinct().withColumn("user_found", F.lit(True))
    products = product_info.select("product_id").distinct().withColumn("product_found", F.lit(True))
    flagged = joined.select("user_id", "product_id").join(users, "user_id", "left").join(products, "product_id", "left")
    user_missing = F.col("user_found").isNull()
    misses = flagged.select(
        F.when(user_missing, F.lit("user")).when(F.col("product_found").isNull(), F.lit("product")).alias("dimension"),
        F.when(user_missing, F.col("user_id")).otherwise(F.col("product_id")).alias("key"),
    ).where(F.col("dimension").isNotNull())
    return misses.groupBy("dimension", "key").agg(F.count(F.lit(1)).alias("line_count"))
