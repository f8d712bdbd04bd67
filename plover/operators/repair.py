"""Repairs for messages that the ingest diverts, as far as their content allows.

A repaired message is built as a new value and decoded like any other: the ingest's own rules decide whether it can
be stored now.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column as Expression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.operators.decode import ARRIVED_AT, CORRUPT, EMPTY, decode_messages, rejects
from plover.schemas import SHAPES, Column, Shape

#: Cutting one of these would name another post or account.
IDS = ("id_str", "tweet_id", "user_id")
#: The message as it was sent, and why it was diverted.
SENT = ("sent_key", "sent_value", "sent_reason")


def _as_message(rows: DataFrame, key: str, value: Expression) -> DataFrame:
    return rows.select("topic", "partition", "offset", F.col(ARRIVED_AT).alias("timestamp"), F.col(key).alias("key"), value.alias("value"), *SENT)


def _repaired_value(shape: Shape) -> Expression:
    """The value anew, from fields that were all read as text; null where one can't be repaired."""
    fields, lost = [], F.coalesce(F.col("reason").isin(EMPTY, CORRUPT), F.lit(False))
    for column in shape.columns:
        field = F.col(column.name)
        if column.type != "string":
            number = F.when(field.rlike(r"^-?[0-9]+\z"), field.try_cast(column.type))
            lost, field = lost | (field.isNotNull() & number.isNull()), number
        elif column.name == shape.post_id:
            prefix = shape.key_prefix
            field = F.coalesce(field, F.when(F.col("key").startswith(prefix), F.substr("key", F.lit(len(prefix) + 1))))
        elif column.width and column.name not in IDS:
            field = F.substring(field, 1, column.width)
        fields.append(field.alias(column.name))
    return F.when(~lost, F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})).cast("binary")


def _repair(messages: DataFrame, shape: Shape) -> DataFrame:
    kept = messages.withColumns({"sent_key": F.col("key"), "sent_value": F.col("value")})
    diverted = rejects(decode_messages(kept, shape, SENT[:2])).withColumnRenamed("reason", "sent_reason")
    as_text = replace(shape, columns=tuple(Column(c.name) for c in shape.columns))
    read = decode_messages(_as_message(diverted, "sent_key", F.col("sent_value")), as_text, SENT)
    value = "repaired_value"
    anew = _as_message(read, "sent_key", _repaired_value(shape)).withColumn(value, F.col("value").cast("string"))
    checked = decode_messages(anew, shape, (*SENT, value))
    says_something = F.coalesce(*[F.col(c).cast("string") for c in shape.names if c != shape.post_id]).isNotNull()
    repaired = F.col("reason").isNull() & says_something
    return checked.select(
        "topic", "partition", "offset", F.col("sent_reason").alias("reason"), repaired.alias("repaired"),
        F.when(repaired, F.col(value)).alias("value"), "sent_key", "sent_value",
    )


def repair_messages(messages: DataFrame) -> DataFrame:
    """Every message that the ingest diverts, with its reason and, if it can be repaired, a value that passes.

    ``topic, partition, offset, reason, repaired, value, sent_key, sent_value``. All that apply are done: a whole
    number sent as text becomes a number, a missing post id is taken from the message key, and a text over its width
    is cut, unless it is an id. A message with nothing but a post id isn't worth storing and stays as it is.
    """
    return reduce(DataFrame.unionByName, [_repair(messages, shape) for shape in SHAPES])
