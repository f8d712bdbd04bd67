"""Decode topic messages into typed shape columns and divert those that must not be stored.

Decoding is permissive, as the stream readers need it to be: a bad message never stops
ingestion. Each row carries a ``corrupt`` flag and the first reason it cannot be stored, so
ingestion can write good rows and set the bad ones aside in the same micro-batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.functions import utf8_text
from plover.schemas import SHAPES, Shape

CORRUPT_FIELD = "_corrupt_record"
ARRIVED_AT = "arrived_at"  # the message timestamp, renamed: two shapes have a field named timestamp

# Reasons a message is diverted, in the order they are tested.
EMPTY = "empty"
CORRUPT = "corrupt"
MISSING_KEY = "missing_key"
TOO_LONG = "too_long"
REJECT_REASONS = (EMPTY, CORRUPT, MISSING_KEY, TOO_LONG)


def _decode_schema(shape: Shape) -> T.StructType:
    return T.StructType(shape.value_schema.fields + [T.StructField(CORRUPT_FIELD, T.StringType())])


def decode_messages(messages: DataFrame, shape: Shape, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode the messages of one topic into the shape's typed columns.

    Output: ``topic, key, partition, offset, arrived_at`` (the message timestamp), the
    shape's columns, ``corrupt``
    and ``reason`` (null for a message that can be stored). Values are read as UTF-8 with
    invalid bytes replaced; a field of the wrong type is null and marks the row corrupt;
    text that is not one JSON object leaves every field null and is corrupt; a null or
    empty value is not corrupt but is rejected as empty. Columns of messages named in
    ``keep`` come along unchanged.
    """
    empty = F.col("value").isNull() | (F.length("value") == 0)
    # The repaired text is computed once, in its own projection, and reused three times.
    base = messages.where(F.col("topic") == shape.topic).select(
        F.col("topic"),
        utf8_text("key").alias("key"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias(ARRIVED_AT),
        *keep,
        empty.alias("_empty"),
        utf8_text("value").alias("_text"),
    )
    text = F.col("_text")
    parsed = F.from_json(
        text, _decode_schema(shape), {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}
    )
    # Values normally start and end with their braces; only the rest pay for a trim.
    opens = F.when(text.startswith("{"), F.lit(True)).otherwise(F.ltrim(text).startswith("{"))
    closes = F.when(text.endswith("}"), F.lit(True)).otherwise(F.rtrim(text).endswith("}"))
    # Each stage's columns come out of a generator (inline of a one-row array). Filters on
    # them, such as valid() or a key check, then stay above it instead of being rewritten
    # into copies of the parse, so every message is parsed once.
    decoded = base.select(
        "topic", "key", "partition", "offset", ARRIVED_AT, *keep, "_empty", "_text",
        _once(opens.alias("_opens"), closes.alias("_closes"), parsed.alias("_d")),
    )
    not_object = ~F.col("_opens") | ~F.col("_closes") | F.col("_d").isNull()
    corrupt = F.coalesce(~F.col("_empty") & (not_object | F.col("_d").getField(CORRUPT_FIELD).isNotNull()), F.lit(False))
    fields = [
        F.when(~not_object, _field_value(F.col("_d").getField(c.name), c)).cast(shape.value_schema[c.name].dataType).alias(c.name)
        for c in shape.columns
    ]
    typed = decoded.select(
        "topic", "key", "partition", "offset", ARRIVED_AT, *keep, _once(*fields, corrupt.alias("corrupt"), F.col("_empty"))
    )
    return typed.select(
        *[c for c in typed.columns if c != "_empty"],
        reject_reason(shape, F.col("_empty"), F.col("corrupt")).alias("reason"),
    )


def _once(*cols: Column) -> Column:
    """Columns produced by a generator, which the optimizer does not inline into filters."""
    return F.inline(F.array(F.struct(*cols)))


# A flat JSON array or object: brackets with strings (which may contain anything escaped)
# or other characters between them, but no nested brackets. The repeats are possessive:
# others keep a stack frame for each character, and a long value would overflow the stack.
_FLAT_ARRAY = r"\[(?:[^\[\]\"]|\"(?:[^\"\\]|\\.)*+\")*+\]"
_FLAT_OBJECT = r"\{(?:[^{}\"]|\"(?:[^\"\\]|\\.)*+\")*+\}"


def _field_value(parsed: Column, column) -> Column:
    """A string field's value; an array or object there is kept as its JSON text in the message.

    Spark's parser re-serialises such a value compactly; the text as the message wrote it
    (spacing and escapes included) is taken from the message instead. Only values that
    start with a bracket are looked up, so ordinary strings cost nothing extra.
    """
    if column.type != "string":
        return parsed
    pattern = rf'"{column.name}"\s*:\s*({_FLAT_ARRAY}|{_FLAT_OBJECT})'
    verbatim = F.regexp_extract(F.col("_text"), pattern, 1)
    nested = parsed.startswith("[") | parsed.startswith("{")
    return F.when(nested & (verbatim != F.lit("")), verbatim).otherwise(parsed)


def _too_long(shape: Shape) -> Column:
    checks = [F.coalesce(F.length(c) > w, F.lit(False)) for c, w in shape.widths.items()]
    return reduce(lambda a, b: a | b, checks, F.lit(False))


def _missing_key(shape: Shape) -> Column:
    return F.col(shape.post_id).isNull() if shape.post_id else F.col("key").isNull()


def reject_reason(shape: Shape, empty: Column, corrupt: Column) -> Column:
    """First reason a decoded message cannot be stored, or null when it can."""
    return (
        F.when(empty, F.lit(EMPTY))
        .when(corrupt, F.lit(CORRUPT))
        .when(_missing_key(shape), F.lit(MISSING_KEY))
        .when(_too_long(shape), F.lit(TOO_LONG))
    )


def decoded_view(decoded: DataFrame, shape: Shape) -> DataFrame:
    """The public decode columns: key, position, typed fields and the corrupt flag."""
    return decoded.select("key", "partition", "offset", *shape.names, "corrupt")


def valid(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull())


def rejects(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull())


def split_rejects(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejects)``: rows that can be stored, and rows to write aside with their reason."""
    return valid(decoded), rejects(decoded)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Every message of the three topics that ingestion diverts, with its first reason."""
    parts = [
        rejects(decode_messages(messages, s)).select("topic", "partition", "offset", "reason") for s in SHAPES
    ]
    return reduce(DataFrame.unionByName, parts)


def rejects_by_reason(messages: DataFrame) -> DataFrame:
    """Diverted messages per topic and reason, with their share of all the topic's messages.

    One pass over the messages per topic: the decode is fused into a single aggregate that
    counts rows per (topic, reason), so the shuffle carries at most a few rows per task.
    """
    parts = [decode_messages(messages, s).select("topic", "reason") for s in SHAPES]
    counted = reduce(DataFrame.unionByName, parts).groupBy("topic", "reason").agg(F.count("*").alias("messages"))
    totals = F.sum("messages").over(_by_topic())
    return (
        counted.withColumn("share", F.col("messages") / totals)
        .where(F.col("reason").isNotNull())
        .select("topic", "reason", "messages", "share")
    )


def _by_topic():
    from pyspark.sql import Window

    return Window.partitionBy("topic")
