"""Decoding and encoding of topic messages.

Messages are JSON objects with camelCase names.  Every field is first read as
text, which keeps the exact spelling of numbers (quoted or not), and is then
typed: integers and money accept a JSON number or a numeric string, and money
is rounded half-up to cents.  A message that is NULL, empty, not JSON,
truncated, or JSON that is not an object yields no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.money import int_from_text, money_from_text

# Field and value of the object that is appended to every message before it is parsed.
END_FIELD, END_MARK = "_end", "9f1c66e0"


def _text_schema(fields) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(wire, T.StringType()) for wire in [*(f[0] for f in fields), END_FIELD]]))


def _typed(text: Column, kind: str) -> Column:
    if kind == "int":
        return int_from_text(text)
    if kind == "money":
        return money_from_text(text)
    return text


def parse_messages(raw: DataFrame, fields, keep_envelope: bool = True) -> DataFrame:
    """Every message with its typed fields and a ``decoded`` flag.

    ``decoded`` is false for messages that are NULL, empty, not JSON,
    truncated, or JSON that is not an object; their fields are NULL.  The message
    is read as the first element of an array whose second and last one is a mark:
    anything after the object, a closing bracket too, hides or moves the mark and
    makes the message invalid.
    """
    parsed = F.from_json(
        F.concat(F.lit("["), F.col("value"), F.lit(f',{{"{END_FIELD}":"{END_MARK}"}}]')),
        _text_schema(fields),
        {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    whole = lambda p: (F.size(p) == 2) & (F.get(p, F.lit(1))[END_FIELD] == END_MARK)
    # Spark would copy a plain expression, and with it the parse, into every field and filter.
    only = F.explode(F.transform(F.array(parsed), lambda p: F.when(whole(p), F.get(p, F.lit(0)))))
    envelope = ["partition", "offset"] if keep_envelope else []
    with_struct = raw.select(only.alias("m"), F.col("timestamp").alias("event_ts"), *envelope)
    typed = [_typed(F.col("m")[wire], kind).alias(name) for wire, name, kind in fields]
    decoded = F.col("m").isNotNull()
    return with_struct.select(*typed, "event_ts", *envelope, decoded.alias("decoded"))


def decode_messages(raw: DataFrame, fields, keep_envelope: bool = True) -> DataFrame:
    """Decode ``raw.value`` into one typed column per field, dropping undecodable messages.

    ``raw`` has the topic envelope (value, partition, offset, timestamp).  The
    result has the fields' snake_case columns, then ``event_ts`` (the record
    time) and, when ``keep_envelope``, ``partition`` and ``offset``.
    """
    return parse_messages(raw, fields, keep_envelope).where(F.col("decoded")).drop("decoded")


def encode_messages(rows: DataFrame, fields) -> Column:
    """One JSON object per row with the fields under their camelCase names.

    NULL fields are omitted; integers and money are JSON numbers.
    """
    return F.to_json(F.struct(*[F.col(name).alias(wire) for wire, name, _ in fields]))
