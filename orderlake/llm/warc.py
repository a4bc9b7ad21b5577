"""WARC archives written and read as a table of record chunks.

A payload larger than ``CHUNK_BYTES`` becomes several rows of one record: the
first chunk is its ``response``, the others are its ``continuation`` records,
as the format's segmentation lays down.  One row is one record in the file, so
Spark's own text writer and reader store them, with its usual commit of
finished tasks.  A payload is whole only in the input row; it is hashed and cut
there in slices, and every later step, reading included, sees one chunk at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

CHUNK_BYTES = 1 << 20
# Payloads below this size are always stored, even if equal to another one.
MIN_REVISIT_BYTES = 0

_MARK = "WARC/1.0\r\n"
# The format's name for a revisit whose payload has the same digest.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_RECORD_END = "\r\n\r\n"


def _chunk_ends(payload: memoryview, chunk_bytes: int) -> list[int]:
    """Where the chunks of a payload end: at most ``chunk_bytes`` apart, and within every line that opens a record."""
    ends, at = [], 0
    for stop in [*(mark.start() + len(b"WARC/1.") for mark in re.finditer(_MARK.encode(), payload)), len(payload)]:
        ends += [*range(at + chunk_bytes, stop, chunk_bytes), stop]
        at = stop
    return ends


def _cut_payloads(pages: DataFrame, chunk_bytes: int, heads_only: bool) -> DataFrame:
    """Chunk rows of (``page_id, url, payload``), each with the size and digest of its whole payload.

    The payload is hashed slice by slice where Arrow holds it and is never copied
    whole.  With ``heads_only``, every page gives one row without payload.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, held = [], 0
            for page, url, value in zip(*(batch.column(name) for name in ("page_id", "url", "payload"))):
                payload = memoryview(value.as_buffer())
                ends, digest = _chunk_ends(payload, chunk_bytes), hashlib.sha1()
                bounds = list(zip([0, *ends], ends))
                for start, end in bounds:
                    digest.update(payload[start:end])
                about = (len(payload), base64.b32encode(digest.digest()).decode(), len(ends))
                for number, (start, end) in enumerate(bounds[:1] if heads_only else bounds):
                    chunk = b"" if heads_only else bytes(payload[start:end])
                    out.append((page.as_py(), url.as_py(), *about, number, chunk))
                    held += len(chunk)
                    if held >= chunk_bytes:
                        yield _batch(out, schema)
                        out, held = [], 0
            yield _batch(out, schema)

    names = [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("n_chunks", pa.int32()), ("chunk_number", pa.int32()), ("chunk", pa.binary())]
    page_type = pages.schema["page_id"].dataType
    schema = pa.schema([("page_id", to_arrow_type(page_type)), ("url", pa.string()), *names])
    return pages.mapInArrow(rows, T.StructType([
        T.StructField("page_id", page_type), T.StructField("url", T.StringType()), T.StructField("payload_bytes", T.LongType()),
        T.StructField("payload_digest", T.StringType()), T.StructField("n_chunks", T.IntegerType()),
        T.StructField("chunk_number", T.IntegerType()), T.StructField("chunk", T.BinaryType())]))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(values, kind.type) for values, kind in zip(columns, schema)], schema=schema)


def record_chunks(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Turn (``page_id, url, html``) into rows of ``page_id, chunk_number`` with header fields and payload bytes.

    Of equal payloads of ``min_revisit_bytes`` or more, the smallest ``page_id`` keeps
    the payload; the others refer to it.  A chunk never holds the line that opens a
    record: a payload with such a line is cut within it, so files can be read
    record by record.  Within a partition, a page's chunks follow each other.
    """
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    heads = _cut_payloads(pages, chunk_bytes, heads_only=True).select("page_id", "payload_bytes", "payload_digest")
    originals = (
        heads.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("payload_digest", "payload_bytes")
        .agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    )
    revisits = heads.join(originals, ["payload_digest", "payload_bytes"]).where("page_id <> refers_to").select("page_id", "refers_to")
    stored = F.col("refers_to").isNull()
    # A page's chunks come from one task, so they also stay together where Spark splits a skewed partition.
    return (
        _cut_payloads(pages, chunk_bytes, heads_only=False).join(revisits, "page_id", "left")
        .where(stored | (F.col("chunk_number") == 0))
        .withColumn("chunk", F.when(stored, F.col("chunk")).otherwise(F.lit(b"")))
        .withColumn("n_chunks", F.when(stored, F.col("n_chunks")).otherwise(1))
        .sortWithinPartitions("page_id", "chunk_number")
    )


def write_archive(chunks: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write chunk rows as gzip-compressed WARC files in a new folder."""
    record_id = lambda page, chunk: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(":"), chunk.cast("string"), F.lit(">"))
    first = F.col("chunk_number") == 0
    kind = F.when(~first, "continuation").when(F.col("refers_to").isNotNull(), "revisit").otherwise("response")
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", record_id(F.col("page_id"), F.col("chunk_number"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.when(first, F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20"))),
        ("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), F.col("payload_digest")))),
        ("WARC-Refers-To", F.when(F.col("refers_to").isNotNull(), record_id(F.col("refers_to"), F.lit(0)))),
        ("WARC-Profile", F.when(F.col("refers_to").isNotNull(), _SAME_PAYLOAD)),
        ("WARC-Segment-Number", F.when(F.col("n_chunks") > 1, (F.col("chunk_number") + 1).cast("string"))),
        ("WARC-Segment-Origin-ID", F.when(~first, record_id(F.col("page_id"), F.lit(0)))),
        ("WARC-Segment-Total-Length",
         F.when((F.col("n_chunks") > 1) & (F.col("chunk_number") == F.col("n_chunks") - 1), F.col("payload_bytes").cast("string"))),
        ("Content-Length", F.octet_length("chunk").cast("string")),
    ]
    header = F.concat(F.lit(_MARK), *[
        F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields])
    record = F.concat(header, F.lit("\r\n"), F.col("chunk").cast("string"))
    chunks.select(record.alias("value")).write.option("lineSep", _RECORD_END).text(path, compression="gzip")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the chunk rows of an archive that ``write_archive`` made.

    Returns ``record_type, page_id, chunk_number, url, refers_to, payload_digest, chunk``.
    """
    lines = spark.read.option("lineSep", _MARK).text(path).where("value <> ''")
    end = F.locate("\r\n\r\n", F.col("value"))
    parts = lines.select(F.substr("value", F.lit(1), end + 1).alias("header"), F.col("value").cast("binary").alias("record"))
    field = lambda name, pattern: F.regexp_extract("header", rf"(?m)^{name}: {pattern}$", 1)
    header_bytes = F.octet_length("header") + 2
    return parts.select(
        field("WARC-Type", "(.*)").alias("record_type"),
        field("WARC-Record-ID", r"<urn:page:(.*):\d+>").alias("page_id"),
        field("WARC-Record-ID", r"<urn:page:.*:(\d+)>").cast("int").alias("chunk_number"),
        field("WARC-Target-URI", "(.*)").alias("url"),
        F.nullif(field("WARC-Refers-To", r"<urn:page:(.*):\d+>"), F.lit("")).alias("refers_to"),
        field("WARC-Payload-Digest", "sha1:(.*)").alias("payload_digest"),
        F.substring("record", header_bytes + 1, field("Content-Length", r"(\d+)").cast("int")).alias("chunk"),
    )


def check_payloads(chunks: DataFrame) -> DataFrame:
    """One row per record, its size and digest recomputed chunk by chunk from what was read.

    Chunks of a record follow each other in one compressed file, which a single
    task reads in order, so a running digest is all that is held.  A missing or
    misplaced chunk, or a payload unlike its declared digest, raises an error.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record = None
        for batch in batches:
            done = []
            for row in map(dict, (zip(batch.schema.names, values) for values in zip(*(c.to_pylist() for c in batch.columns)))):
                if row["chunk_number"] == 0:
                    if record:
                        done.append(finished(record))
                    record = row | {"sha1": hashlib.sha1(), "size": 0, "next": 0}
                if not record or (row["page_id"], row["chunk_number"]) != (record["page_id"], record["next"]):
                    raise ValueError(f"page {row['page_id']}: chunk {row['chunk_number']} is out of place")
                record["sha1"].update(row["chunk"])
                record["size"] += len(row["chunk"])
                record["next"] += 1
            yield pa.RecordBatch.from_pylist(done, schema)
        if record:
            yield pa.RecordBatch.from_pylist([finished(record)], schema)

    def finished(record: dict) -> dict:
        if record["record_type"] == "revisit":
            return record | {"payload_bytes": None}
        digest = base64.b32encode(record["sha1"].digest()).decode()
        if digest != record["payload_digest"]:
            raise ValueError(f"page {record['page_id']}: the payload read has another digest than its header")
        return record | {"payload_bytes": record["size"]}

    schema = pa.schema([("page_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                        ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64())])
    return chunks.mapInArrow(rows, "page_id string, record_type string, url string, refers_to string, "
                                   "payload_digest string, payload_bytes long")


def archive_index(records: DataFrame) -> DataFrame:
    """Give each revisit the payload size of the record that it refers to."""
    sizes = records.where("payload_bytes IS NOT NULL").select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("original_bytes"))
    return records.join(sizes, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        "refers_to")
