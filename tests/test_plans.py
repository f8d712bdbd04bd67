"""Physical plans: no Python evaluation, pruned scans, bounded top-k and pushed-down limits."""

from __future__ import annotations

import contextlib
import io

import pytest

from plover.plans import analyses, batches, reporting

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_JOBS = [
    getattr(m, n)
    for m, names in (
        (reporting, ["flatten_raw", "decode_raw_messages", "split_rejected_messages", "rejects_by_reason", "parse_event_times",
                     "user_stats", "engagement_stats", "top_users", "table_storage", "metrics_report", "history_totals"]),
        (batches, ["batch_user_counts", "batch_top_users"]),
        (analyses, ["store_coverage_gaps", "user_latest_profile", "time_text_quality", "late_arrivals", "user_running_totals",
                    "hashtag_pairs", "top_users_per_language", "engagement_percentiles_by_language", "mention_counts",
                    "engagement_followers_fit", "approx_top_hashtags", "approx_engagement_quantiles"]),
    )
    for n in names
]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda f: f.__name__)
def test_no_python_in_plans(spark, root, job):
    text = plan(job(spark, root))
    assert not any(node in text for node in PYTHON_NODES)


def test_top_users_reads_three_columns_and_keeps_top_k_bounded(spark, root):
    text = plan(reporting.top_users(spark, root))
    assert "TakeOrderedAndProject" in text
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("text" not in s and "location" not in s for s in schemas)
    assert "struct<username:string,followers:int,engagement:int>" in text


def test_topic_filter_reaches_the_scan(spark, root):
    text = plan(reporting.decode_raw_messages(spark, root))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,raw_tweets)]" in text


def test_per_group_top_k_limits_before_the_shuffle(spark, root):
    text = plan(analyses.top_users_per_language(spark, root))
    assert "WindowGroupLimit" in text


def test_first_wins_combines_before_the_shuffle(spark, root):
    text = plan(batches.batch_user_counts(spark, root))
    assert "partial_min_by" in text


def test_running_totals_read_stored_slices(spark, root):
    """The final plan starts from the slices that were written once, and its windows lie within a slice."""
    df = analyses.user_running_totals(spark, root)
    text = plan(df)
    assert "Scan ExistingRDD" in text and "FileScan" not in text
    simple = df._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in simple.splitlines() if "Window [" in line]
    assert windows and all("_slice" in line for line in windows), windows
