"""Rows of erased accounts: which stored rows go, and which new ones stay out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.functions import message_key
from plover.schemas import ANALYTICS, PROCESSED, RAW, Shape

#: Lists up to so many values are sent to every task; longer ones are joined by a shuffle.
BROADCAST_VALUES = 1_000_000


def values(erased: DataFrame, kind: str, name: str) -> DataFrame:
    return erased.where(F.col("kind") == kind).select(F.col("value").alias(name))


def sized(listed: DataFrame, n: int) -> DataFrame:
    return F.broadcast(listed) if n <= BROADCAST_VALUES else listed


def without_erased(rows: DataFrame, erased: DataFrame, shape: Shape, posts: DataFrame) -> DataFrame:
    """New rows without those of erased accounts.

    ``posts`` has the ``id_str`` of all stored and archived posts. A processed row names no account but a screen name: it stays out if
    its post was erased, or if its name is an erased account's and no stored post tells whose it is.
    """
    n = erased.count()
    listed = lambda kind, name: sized(values(erased, kind, name), n)
    if shape is ANALYTICS:
        rows = rows.join(listed("user_id", "user_id"), "user_id", "left_anti")
        keys = values(erased, "post_id", "id").select(message_key(ANALYTICS.key_prefix, F.col("id")).alias("source_key"))
        return rows.join(sized(keys, n), "source_key", "left_anti")
    rows = rows.join(listed("post_id", shape.post_id), shape.post_id, "left_anti")
    if shape is RAW:
        return rows.join(listed("user_id", "user_id"), "user_id", "left_anti")
    named = rows.join(listed("screen_name", "user"), "user", "left_semi").select(PROCESSED.post_id)
    unknown = named.join(posts.select(F.col(RAW.post_id).alias(PROCESSED.post_id)), PROCESSED.post_id, "left_anti")
    return rows.join(unknown, PROCESSED.post_id, "left_anti")
