"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs a file read and not a new
    run of everything before it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
