"""The whole run from documents to summaries: its counts, and restarts after a failing stage."""

from __future__ import annotations

import pytest

from plover.operators.shapes import to_shape
from plover.plans import flow
from plover.plans.catalog import TABLE_SCHEMAS, parquet_store
from plover.schemas import ANALYTICS, RAW, USER_SUMMARY
from plover.sources.messages import FileTransport
from plover.sources.store import ParquetStore


def test_restart_publishes_once_and_a_second_run_adds_nothing(spark, data_dir, scratch, monkeypatch):
    tweets = parquet_store(spark, f"{data_dir}/odd").read("tweets")
    log, store = FileTransport(f"{scratch}/log"), ParquetStore(spark, f"{scratch}/store", dict(TABLE_SCHEMAS))
    summaries = ParquetStore(spark, f"{scratch}/summaries")

    def broken(*args):
        raise RuntimeError("made up for this test")

    with monkeypatch.context() as patch:
        patch.setattr(flow, "run_ingest", broken)
        with pytest.raises(RuntimeError):
            flow.run_from_documents(tweets, log, store, summaries, "first")
    got = {r.table_name: r for r in flow.run_from_documents(tweets, log, store, summaries, "first").collect()}
    n = tweets.count()
    assert all(r.published == n == log.read(spark, t).count() for r, t in ((got[RAW.table], RAW.topic), (got[ANALYTICS.table], ANALYTICS.topic)))
    fits = to_shape(tweets, RAW).where(" and ".join(f"coalesce(length({c}) <= {w}, true)" for c, w in RAW.widths.items()) + " and id_str is not null")
    assert got[RAW.table].rejected == n - fits.count()
    assert got[RAW.table].accepted == got[RAW.table].rows_after == fits.select("id_str").distinct().count()
    assert summaries.read(USER_SUMMARY).count() > 0
    again = flow.run_from_documents(tweets, log, store, summaries, "second").collect()
    assert [r.accepted for r in again] == [0, 0, 0]
