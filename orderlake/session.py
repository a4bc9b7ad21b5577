"""Session settings the warehouse relies on, and where jobs keep their state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# All metric windows, day boundaries and formatted times are UTC.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def build_session(app_name: str = "orderlake", master: str | None = None, **conf) -> SparkSession:
    """Create (or reuse) a session with the warehouse defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so dates and formats follow UTC days."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only when that is unset and
    the session runs in local mode is a private folder created and registered,
    so that tests and single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running orderlake jobs")
    root = tempfile.mkdtemp(prefix="orderlake-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark).rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")


class SessionConf:
    """Set session options for the block, restoring the previous values after.

    Structured Streaming copies the session's options when a query starts, so
    options set around ``start()`` apply to that query only; the number of
    shuffle partitions then fixes its state partitions for the life of its
    checkpoint.
    """

    def __init__(self, spark: SparkSession, options: dict):
        self.spark = spark
        self.options = {k: v for k, v in options.items() if v is not None}
        self.previous = {}

    def __enter__(self):
        for key, value in self.options.items():
            self.previous[key] = self.spark.conf.get(key, None)
            self.spark.conf.set(key, str(value))
        return self

    def __exit__(self, *exc):
        for key, value in self.previous.items():
            if value is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, value)
        return False
