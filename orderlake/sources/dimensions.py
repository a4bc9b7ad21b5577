"""The user and product dimensions: reading, and validated replacement loads.

A loaded dimension is a folder of versions, ``version=1`` and so on.  A load
writes the next one; readers take the newest that is complete, so they see the
old table until the new one is whole, and keep it when a load fails.  Old
versions stay until the folder's owner removes them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.schemas import PRODUCT_INFO, USER_INFO


class DimensionLoadError(ValueError):
    """Raised when a dimension load breaks NOT NULL or primary-key rules."""


def read_dimension_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a dimension table from a relational database."""
    return spark.read.jdbc(url, table, properties=properties or {})


def conform(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast ``rows`` to the declared column names and types, in order."""
    return rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def check_dimension(rows: DataFrame, schema: T.StructType, key: str) -> dict:
    """Count rows, NULLs per column and repeated keys of ``rows``.

    One aggregation by key (partially aggregated before its shuffle) and a
    one-row roll-up; returns ``{"rows": n, "repeated_keys": n, "null_<col>": n}``.
    """
    per_key = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"null_{f.name}") for f in schema.fields],
    )
    summary = per_key.agg(
        F.sum("n").alias("rows"),
        F.count_if((F.col("n") > 1) & F.col(key).isNotNull()).alias("repeated_keys"),
        *[F.sum(f"null_{f.name}").alias(f"null_{f.name}") for f in schema.fields],
    ).first()
    return {k: int(v or 0) for k, v in summary.asDict().items()}


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """The versions stored under ``path``, and whether each is complete: Spark marks a whole table with a last file."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [entry.getPath() for entry in files.listStatus(folder)] if files.exists(folder) else []
    return {
        int(version.getName().removeprefix("version=")): files.exists(jvm.org.apache.hadoop.fs.Path(version, "_SUCCESS"))
        for version in found if version.getName().startswith("version=")
    }


def read_dimension(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the dimension under ``path``, or the plain table stored there."""
    complete = [number for number, whole in _versions(spark, path).items() if whole]
    return spark.read.parquet(os.path.join(path, f"version={max(complete)}") if complete else path)


def load_dimension(rows: DataFrame, schema: T.StructType, key: str, target_path: str) -> DataFrame:
    """Validate ``rows`` and replace the stored dimension table, then read it back.

    The rows are cast to ``schema``.  The load fails before anything is written,
    leaving any previous table in place, when a field is NULL or ``key`` repeats
    (exact comparison).  Otherwise they become the next version under
    ``target_path``, which :func:`read_dimension` returns once it is complete.  Of
    two loads at the same time, one fails.
    """
    typed = conform(rows, schema)
    report = check_dimension(typed, schema, key)
    problems = {k: v for k, v in report.items() if k != "rows" and v}
    if problems:
        raise DimensionLoadError(f"dimension load rejected: {problems}")
    spark = rows.sparkSession
    version = max(_versions(spark, target_path), default=0) + 1
    typed.write.parquet(os.path.join(target_path, f"version={version}"))
    return read_dimension(spark, target_path)


def load_user_info(rows: DataFrame, target_path: str) -> DataFrame:
    """Replace the stored ``user_info`` table with validated ``rows``."""
    return load_dimension(rows, USER_INFO, "user_id", target_path)


def load_product_info(rows: DataFrame, target_path: str) -> DataFrame:
    """Replace the stored ``product_info`` table with validated ``rows``."""
    return load_dimension(rows, PRODUCT_INFO, "product_id", target_path)


