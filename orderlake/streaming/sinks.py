"""Sinks for the streaming jobs besides the metric store and topic files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from orderlake.schemas import METRIC_TABLES
from orderlake.sources.metric_store import jdbc_append


def start_console_sink(stream: DataFrame, label: str, checkpoint: str | None = None, truncate: bool = False):
    """Print each micro-batch of ``stream`` under ``label`` (for watching a job)."""
    writer = stream.writeStream.format("console").queryName(label).option("truncate", str(truncate).lower())
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def jdbc_metric_writer(
    url: str, properties: dict | None = None, batch_size: int = 1000, retries: int = 3
) -> Callable[[DataFrame, str], None]:
    """A metric writer that appends to same-named tables of a relational database.

    Use it with ``start_order_metrics(..., write_table=jdbc_metric_writer(url))``
    and a 5-second trigger to batch inserts by 1,000 rows or 5 seconds.  Plain
    appends are at-least-once: a replayed micro-batch inserts its rows again.
    """

    def write(rows: DataFrame, table: str) -> None:
        columns, _ = METRIC_TABLES[table]
        jdbc_append(rows.select(*columns), url, table, properties, batch_size, retries)

    return write


def rows_dropped_by_watermark(query) -> int:
    """Rows a streaming query's stateful operators dropped as late, over its recent progress.

    Compare with ``plans.feeds.topic_lateness`` when choosing a watermark
    delay: rows further behind than the delay are dropped here.
    """
    return sum(
        op.get("numRowsDroppedByWatermark", 0) or 0
        for progress in query.recentProgress
        for op in progress.get("stateOperators", [])
    )
