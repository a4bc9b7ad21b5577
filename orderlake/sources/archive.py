"""Tables kept as Parquet under one base folder, one ``<name>.parquet`` each.

Topic archives (``order_msgs``, ``line_msgs``, ``wide_msgs``) keep the broker
envelope (value, partition, offset, timestamp).  Dimensions and metric tables
keep their declared columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import ENVELOPE

ORDER_TOPIC = "order_msgs"
LINE_TOPIC = "line_msgs"
WIDE_TOPIC = "wide_msgs"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(base_dir, name))


def read_topic(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    """Read an archived topic as a batch DataFrame with the envelope schema."""
    return spark.read.schema(ENVELOPE).parquet(table_path(base_dir, topic))
