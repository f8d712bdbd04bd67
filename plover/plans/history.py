"""Full-history batch job: engagement reports over the stored tables, kept as summary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators import reports as rep
from plover.plans.catalog import stored_columns
from plover.plans.reporting import combine_one_row
from plover.schemas import ANALYTICS, HASHTAG_SUMMARY, LANGUAGE_SUMMARY, PROCESSED, RAW, USER_SUMMARY
from plover.sources.store import TableStore


def read_base_tables(source: TableStore) -> dict[str, DataFrame]:
    """The three stored tables; raises if any of them cannot be read."""
    tables = {}
    for shape in (RAW, PROCESSED, ANALYTICS):
        df = source.read(shape.table)
        df.schema  # resolves the relation now, so a missing table fails the job before any write
        tables[shape.table] = stored_columns(df, shape.table)
    return tables


# grouping_id() of each grouping set over (username, language, location): a bit is set
# for every column the set does not group by, the first column being the highest bit.
_BY_USER, _BY_LANGUAGE, _BY_LOCATION = 0b011, 0b101, 0b110


def analytics_rollup(analytics: DataFrame) -> DataFrame:
    """Per username, per language and per location aggregates from one scan of the rows.

    One grouping-sets aggregate: each row feeds three groups, combined map-side, so the
    stored analytics are read once for the user summary, the language summary and the
    three distinct totals.
    """
    return analytics.groupingSets(
        [["username"], ["language"], ["location"]], "username", "language", "location"
    ).agg(
        F.grouping_id().alias("_set"),
        F.count("*").alias("rows"),
        F.sum(F.col("followers").cast("bigint")).alias("sum_followers"),
        F.count("followers").alias("n_followers"),
        F.sum(F.col("engagement").cast("bigint")).alias("sum_engagement"),
        F.count("engagement").alias("n_engagement"),
    )


def _mean(total: str, n: str) -> F.Column:
    return F.when(F.col(n) > 0, F.col(total).cast("double") / F.col(n))


def user_summary(rollup: DataFrame) -> DataFrame:
    return rollup.where(F.col("_set") == _BY_USER).select(
        "username",
        F.col("rows").alias("tweet_count"),
        F.col("sum_followers").alias("total_followers"),
        _mean("sum_followers", "n_followers").alias("avg_followers"),
        F.col("sum_engagement").alias("total_engagement"),
    )


def language_summary(rollup: DataFrame) -> DataFrame:
    return rollup.where(F.col("_set") == _BY_LANGUAGE).select(
        "language",
        F.col("rows").alias("tweet_count"),
        _mean("sum_engagement", "n_engagement").alias("avg_engagement"),
        F.col("sum_engagement").alias("total_engagement"),
    )


def rollup_totals(rollup: DataFrame) -> DataFrame:
    """Distinct usernames, languages and locations (null counted): the groups of each set."""
    return rollup.agg(
        F.count_if(F.col("_set") == _BY_USER).alias("total_users"),
        F.count_if(F.col("_set") == _BY_LANGUAGE).alias("total_languages"),
        F.count_if(F.col("_set") == _BY_LOCATION).alias("total_locations"),
    )


def summaries(tables: dict[str, DataFrame], rollup: DataFrame | None = None) -> dict[str, DataFrame]:
    """The three summary tables, complete and unsorted."""
    rollup = rollup if rollup is not None else analytics_rollup(tables[ANALYTICS.table])
    return {
        USER_SUMMARY: user_summary(rollup),
        HASHTAG_SUMMARY: rep.hashtag_stats(tables[PROCESSED.table]),
        LANGUAGE_SUMMARY: language_summary(rollup),
    }


def totals(tables: dict[str, DataFrame], rollup: DataFrame | None = None) -> DataFrame:
    """One row: stored raw posts, and distinct users, languages and locations (null counted)."""
    rollup = rollup if rollup is not None else analytics_rollup(tables[ANALYTICS.table])
    return combine_one_row(rep.tweet_total(tables[RAW.table]), rollup_totals(rollup))


def write_summaries(reports: dict[str, DataFrame], store: TableStore) -> None:
    """Replace the summary tables with the full, unsorted reports, all or none."""
    store.replace(reports)


def history_summaries(spark: SparkSession, source: TableStore, target: TableStore) -> DataFrame:
    """Read the stored tables, replace the three summaries in ``target``, return the totals.

    The summaries are replaced together: all three are written before any becomes
    visible, so an error leaves the previous summaries in place. The analytics rows are
    read once (:func:`analytics_rollup`); the small rollup is kept for the two summaries and
    the totals, and the totals row is computed before it is released.
    """
    tables = read_base_tables(source)
    rollup = analytics_rollup(tables[ANALYTICS.table]).persist()
    try:
        rollup.count()  # build it once, before the concurrent summary writes read it
        write_summaries(summaries(tables, rollup), target)
        row = totals(tables, rollup).collect()[0]
    finally:
        rollup.unpersist()
    schema = "total_tweets bigint, total_users bigint, total_languages bigint, total_locations bigint"
    return spark.createDataFrame([tuple(row)], schema)
