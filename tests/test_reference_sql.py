"""Every report with reference SQL returns exactly the rows DuckDB computes from that SQL."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from compare import assert_same_rows
from plover.plans import analyses, history, maintenance, reporting
from plover.plans.catalog import TABLE_SCHEMAS, parquet_store
from plover.plans.reference_sql import names, reference_sql
from plover.sources.store import ParquetStore

AS_OF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
TABLES = ["tweets", "messages", "raw_tweets", "processed_tweets", "analytics_data", "raw_tweets_archive"]


def _writable_copy(spark, root, scratch, tables):
    store = ParquetStore(spark, f"{scratch}/store", dict(TABLE_SCHEMAS))
    for t in tables:
        store.append(parquet_store(spark, root).read(t), t)
    return store


def run_job(name, spark, root, scratch):
    """The job behind each reference query, writing only under ``scratch``."""
    if hasattr(reporting, name) and name not in ("recent_analytics", "metrics_report", "mode_extents"):
        return getattr(reporting, name)(spark, root)
    if hasattr(analyses, name):
        return getattr(analyses, name)(spark, root)
    if name == "recent_analytics":
        return reporting.recent_analytics(spark, root, AS_OF)
    if name == "metrics_report":
        return reporting.metrics_report(spark, root, AS_OF)
    if name == "mode_extents":
        return reporting.mode_extents(spark, root, AS_OF)
    if name == "history_summaries":
        target = ParquetStore(spark, f"{scratch}/summaries")
        return history.history_summaries(spark, parquet_store(spark, root), target)
    if name == "ensure_base_tables":
        return maintenance.ensure_base_tables(
            _writable_copy(spark, root, scratch, ["raw_tweets", "processed_tweets", "analytics_data"])
        )
    if name == "partition_store_by_date":
        return maintenance.partition_store_by_date(parquet_store(spark, root), f"{scratch}/by-date")
    if name == "dedupe_analytics_history":
        return maintenance.dedupe_analytics_history(_writable_copy(spark, root, scratch, ["analytics_data"]))
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    yield root, con
    con.close()


@pytest.mark.parametrize("name", names())
def test_matches_reference_sql(name, tables, spark, scratch):
    root, con = tables
    expected = con.execute(reference_sql(name)).fetchall()
    got = [tuple(r) for r in run_job(name, spark, root, scratch).collect()]
    assert_same_rows(got, expected)
