"""Sends diverted messages again once they are repaired, and keeps the others aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.repair import repair_messages
from plover.schemas import SHAPES
from plover.sources.messages import Transport
from plover.sources.store import ParquetStore

#: Messages that can't be repaired, as they were sent.
UNREPAIRED = "unrepaired_messages"
POSITION = ["topic", "partition", "offset"]


def resend_repaired(spark: SparkSession, transport: Transport, store: ParquetStore) -> DataFrame:
    """Publish repaired messages on their topics under their old keys; returns all diverted ones as repair_messages() does.

    The topics themselves tell what an earlier run has sent, also one that was stopped halfway: a repaired message
    that stands on its topic already isn't sent again, and equal ones are sent once. Messages that can't be repaired
    are added once to the table UNREPAIRED, with their value and reason. A Kafka producer's own retries may still
    repeat a message; the ingest keeps the first of each key.
    """
    messages = reduce(DataFrame.unionByName, [transport.read(spark, shape.topic) for shape in SHAPES])
    # Stored once, as sending adds to the topics that are read here.
    found = repair_messages(messages).checkpoint()
    wanted = found.where("repaired").select("topic", F.col("sent_key").alias("key"), F.col("value").cast("binary").alias("value")).distinct()
    # Few messages need repair, so Spark can send these to the log's tasks; the log itself needn't be shuffled then.
    sent = messages.alias("m").join(wanted.alias("w"), _equal("m", "w"), "left_semi").select("topic", "key", "value")
    transport.publish(wanted.alias("w").join(sent.alias("m"), _equal("w", "m"), "left_anti"))

    aside = found.where("not repaired").select(*POSITION, "reason", F.col("sent_key").alias("key"), F.col("sent_value").alias("value"))
    aside = aside.dropDuplicates(POSITION)
    if store.exists(UNREPAIRED):
        aside = aside.join(store.read(UNREPAIRED).select(*POSITION), POSITION, "left_anti")
    store.append(aside, UNREPAIRED)
    return found


def _equal(left: str, right: str):
    same = [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in ("topic", "key", "value")]
    return same[0] & same[1] & same[2]
