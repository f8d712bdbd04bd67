"""Trend and rate reports on hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from plover.operators import trends

UTC = dt.timezone.utc


def test_shared_texts(spark):
    # Made-up posts for the test.
    rows = [
        ("1", "buy now", "u1", "Sun Feb 01 10:00:00 +0000 2026"),
        ("2", "buy now", "u2", "Sun Feb 01 11:00:00 +0000 2026"),
        ("3", "buy now", "u2", "junk"),
        ("4", "Buy now", "u3", "Sun Feb 01 12:00:00 +0000 2026"),
        ("5", "solo", "u1", None),
        ("6", "solo", "u1", None),
        ("7", "no author", None, None),
        ("8", None, "u4", None),
    ]
    raw = spark.createDataFrame(rows, "id_str string, text string, user_id string, created_at string")
    got = [tuple(r) for r in trends.shared_texts(raw).collect()]
    assert got == [("buy now", 2, 3, dt.datetime(2026, 2, 1, 10), dt.datetime(2026, 2, 1, 11))]


def test_hashtag_hourly_growth(spark):
    rows = [
        ("#a", "Sun Feb 01 10:05:00 +0000 2026"),
        ("#a", "Sun Feb 01 10:55:00 +0000 2026"),
        ("#a", "Sun Feb 01 11:30:00 +0000 2026"),
        ("#a", "Sun Feb 01 13:00:00 +0000 2026"),
        (None, "Sun Feb 01 10:00:00 +0000 2026"),
        (None, "Sun Feb 01 11:00:00 +0000 2026"),
        ("#b", "bad time"),
    ]
    processed = spark.createDataFrame(rows, "hashtags string, timestamp string")
    got = sorted((tuple(r) for r in trends.hashtag_hourly_growth(processed).collect()), key=str)
    def hour(x):
        return dt.datetime(2026, 2, 1, x)

    assert got == sorted(
        [("#a", hour(10), 2, 0, 2), ("#a", hour(11), 1, 2, -1), ("#a", hour(13), 1, 0, 1),
         (None, hour(10), 1, 0, 1), (None, hour(11), 1, 1, 0)],
        key=str,
    )


def test_engagement_rate_by_user(spark):
    rows = [("u1", 10, 100), ("u1", 5, None), ("u1", None, 50), ("u2", 0, 0), ("u3", None, None), (None, 1, 1)]
    analytics = spark.createDataFrame(rows, "user_id string, engagement int, followers int")
    got = {r.user_id: (r.posts, r.total_engagement, r.engagement_per_follower) for r in trends.engagement_rate_by_user(analytics).collect()}
    assert got == {"u1": (3, 15, 0.1), "u2": (1, 0, None), "u3": (1, None, None)}
