"""Summary tables kept up to date by merging what a stream accepts.

A summary is stored as keyed partial aggregates: the counts, sums and non-null counts
that its averages need. The starting summary is one set of partials over the stored
history; every micro-batch appends the partials of the rows it accepted, as the rows of
its own batch. Reading folds the partials per key, so existing keys are updated, new
keys inserted and untouched keys kept, without recomputing the history. A replayed batch
replaces its own partials, so its rows never count twice, and any split of the stream
into batches folds to the same rows. :func:`compact` folds the partials into one piece.
Partials have tables of their own, beside the finished summaries that the history job writes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.schemas import ANALYTICS, HASHTAG_SUMMARY, LANGUAGE_SUMMARY, PROCESSED, USER_SUMMARY, Shape
from plover.sources.messages import Transport
from plover.sources.store import BATCH_COLUMN, ParquetStore, TableStore, new_batch_label
from plover.streaming.ingest import BatchIngest, await_all, start_ingest


def _s(c: str) -> Column:
    return F.sum(F.col(c).cast("bigint"))


@dataclass(frozen=True)
class Summary:
    """A summary table: its key, its shape, and how partials are made and finished."""

    table: str
    shape: Shape
    key: str
    partial_aggs: tuple[tuple[str, str, str], ...]  # (partial column, kind, source column)
    finish: tuple[tuple[str, str], ...]  # (output column, expression over folded partials)

    @property
    def partial_table(self) -> str:
        return f"{self.table}_partials"

    def partials(self, rows: DataFrame) -> DataFrame:
        aggs = []
        for name, kind, src in self.partial_aggs:
            if kind == "rows":
                aggs.append(F.count("*").alias(name))
            elif kind == "sum":
                aggs.append(_s(src).alias(name))
            else:
                aggs.append(F.count(src).alias(name))
        return rows.groupBy(self.key).agg(*aggs)

    def fold(self, partials: DataFrame) -> DataFrame:
        folded = partials.groupBy(self.key).agg(
            *[F.sum(name).cast("bigint").alias(name) for name, _, _ in self.partial_aggs]
        )
        return folded.select(self.key, *[F.expr(expr).alias(out) for out, expr in self.finish])


USER = Summary(
    USER_SUMMARY,
    ANALYTICS,
    "username",
    (("tweet_count", "rows", ""), ("sum_followers", "sum", "followers"), ("n_followers", "count", "followers"),
     ("sum_engagement", "sum", "engagement")),
    (("tweet_count", "tweet_count"), ("total_followers", "sum_followers"),
     ("avg_followers", "sum_followers / n_followers"), ("total_engagement", "sum_engagement")),
)

LANGUAGE = Summary(
    LANGUAGE_SUMMARY,
    ANALYTICS,
    "language",
    (("tweet_count", "rows", ""), ("sum_engagement", "sum", "engagement"), ("n_engagement", "count", "engagement")),
    (("tweet_count", "tweet_count"), ("avg_engagement", "sum_engagement / n_engagement"),
     ("total_engagement", "sum_engagement")),
)

HASHTAG = Summary(
    HASHTAG_SUMMARY,
    PROCESSED,
    "hashtags",
    (("usage_count", "rows", ""), ("sum_retweets", "sum", "retweets"), ("n_retweets", "count", "retweets"),
     ("sum_likes", "sum", "likes"), ("n_likes", "count", "likes")),
    (("usage_count", "usage_count"), ("avg_retweets", "sum_retweets / n_retweets"),
     ("avg_likes", "sum_likes / n_likes")),
)


def start_summary(store: TableStore, summary: Summary, history: DataFrame) -> None:
    """Create the summary from the stored history, unless it already exists."""
    if not store.exists(summary.partial_table):
        store.append(summary.partials(history), summary.partial_table)


def read_summary(store: TableStore, summary: Summary) -> DataFrame:
    return summary.fold(store.read(summary.partial_table).drop("batch_id"))


def compact(store: ParquetStore, summary: Summary) -> None:
    """Fold the partials per key into a single set, replacing the table atomically.

    The newest batch of the stream stays apart, as a restarted stream may replay it.
    """
    partials = store.read_batches(summary.partial_table)
    newest = partials.agg(F.max(BATCH_COLUMN)).collect()[0][0]
    kept = F.col(BATCH_COLUMN) == F.lit(newest if newest is not None and newest >= 0 else None).cast("bigint")
    label = F.when(kept, F.col(BATCH_COLUMN)).otherwise(F.lit(new_batch_label())).alias(BATCH_COLUMN)
    folded = partials.groupBy(summary.key, label).agg(
        *[F.sum(name).cast("bigint").alias(name) for name, _, _ in summary.partial_aggs]
    )
    store.replace({summary.partial_table: folded})


def merge_stream(
    spark: SparkSession,
    transport: Transport,
    store: TableStore,
    summary: Summary,
    available_now: bool = True,
    others: tuple[Summary, ...] = (),
) -> DataFrame:
    """Ingest the summary's topic and merge the accepted rows of every batch into the summary.

    A table has one ingest stream, so ``others`` names further summaries of the same topic to merge into.
    """
    reports = {s.partial_table: s.partials for s in (summary, *others)}
    handler = BatchIngest(store, summary.shape, reports=reports)
    await_all(spark, [start_ingest(spark, transport, store, summary.shape, available_now=available_now, handler=handler)])
    return read_summary(store, summary)
