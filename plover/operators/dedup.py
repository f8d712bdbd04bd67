"""Keep-first deduplication and append-only key checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Messages compete for a key in arrival order: message timestamp, then partition, then offset.
ARRIVAL_ORDER = ("arrived_at", "partition", "offset")


def first_per_key(df: DataFrame, key: str, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per non-null ``key``: the row that is least in ``order``.

    ``min_by`` is an ordinary aggregate, so Spark combines it map-side: every task sends at
    most one candidate per key to the shuffle, and a key that is repeated very often costs
    no more than any other.
    """
    cols = df.columns
    best = F.min_by(F.struct(*cols), F.struct(*order)).alias("_best")
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(best).select("_best.*").select(*cols)


def not_stored(df: DataFrame, stored_keys: DataFrame, key: str, stored_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is absent from the stored key column.

    A left anti join; adaptive execution turns it into a broadcast join at run time when the
    stored side proves small, and keeps a shuffle join otherwise.
    """
    stored_key = stored_key or key
    keys = stored_keys.select(F.col(stored_key).alias(key)).where(F.col(key).isNotNull())
    return df.join(keys, on=key, how="left_anti")
