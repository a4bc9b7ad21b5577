"""orderlake: a Spark-native order warehouse.

The package turns raw order-topic messages into enriched order lines, rolls the
paid lines up into windowed sales metrics, and answers dashboard and monitoring
questions over the stored metric tables.  Every step is a DataFrame
transformation, so the same operators serve batch backfills over archived
topics and Structured Streaming jobs over live ones.

Layout:

* ``sources``   – reading archived or live topics, dimensions and metric tables.
* ``functions`` – column-level helpers (JSON fields, money, time).
* ``operators`` – DataFrame -> DataFrame building blocks (decode, validate,
  deduplicate, interval join, enrichment, windowed metrics, rankings).
* ``plans``     – batch jobs and reports composed from the operators.
* ``streaming`` – the two long-running Structured Streaming jobs and sinks.
"""

__all__ = ["schemas", "session"]
