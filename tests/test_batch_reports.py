"""Each report that the ingest stores with a micro-batch, by value."""

from __future__ import annotations

import pytest

from plover.operators import reports
from plover.schemas import ANALYTICS, PROCESSED


@pytest.fixture(scope="module")
def processed(spark):
    # Posts made up for the test.
    rows = [("ann", "#a", 1, 10), ("ann", "#a", 3, None), ("bob", "#b", None, 5), (None, None, 2, 2), ("Ann", "#A", 2, 3)]
    return spark.createDataFrame([(str(i), "t", user, tag, "ts", r, l) for i, (user, tag, r, l) in enumerate(rows)], PROCESSED.value_schema)


@pytest.fixture(scope="module")
def analytics(spark):
    big = 2_000_000_000  # two of these leave the 32-bit range
    rows = [("ann", big, big, "en", "Oslo"), ("ann", big, big, "en", "Oslo"), ("bob", None, 4, None, "oslo"), (None, 7, None, "de", "Unknown")]
    return spark.createDataFrame([("ts", "u", *row) for row in rows], ANALYTICS.value_schema)


def values(df) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_processed_reports(processed):
    assert values(reports.batch_user_counts(processed)) == {"ann": (2,), "Ann": (1,), "bob": (1,), None: (1,)}
    assert [tuple(r) for r in reports.batch_avg_metrics(processed).collect()] == [(2.0, 5.0)]
    assert [tuple(r) for r in reports.batch_avg_metrics(processed.where("false")).collect()] == [(None, None)]
    assert values(reports.batch_hashtag_counts(processed)) == {"#a": (2,), "#A": (1,), "#b": (1,), None: (1,)}


def test_analytics_reports(analytics):
    assert values(reports.batch_language_engagement(analytics)) == {"en": (2e9, 4_000_000_000), None: (4.0, 4), "de": (None, None)}
    assert values(reports.batch_top_locations(analytics)) == {"Oslo": (4_000_000_000,), "oslo": (None,), "Unknown": (7,)}
    assert values(reports.batch_top_users(analytics)) == {"ann": (4_000_000_000,), "bob": (4,), None: (None,)}
