"""Column expressions on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from plover import functions as pf

UTC = dt.timezone.utc


def test_primary_hashtag(spark):
    df = spark.createDataFrame(
        [(["#a", "#b"],), ([],), (None,), ([""],), ([None, "#x"],), (["#A", "#a"],)], "tags array<string>"
    )
    got = [r[0] for r in df.select(pf.primary_hashtag("tags")).collect()]
    assert got == ["#a", "NoHashtag", "NoHashtag", "", None, "#A"]


def test_location_or_unknown_keeps_white_space(spark):
    df = spark.createDataFrame([("Paris",), ("",), (None,), ("  ",)], "l string")
    assert [r[0] for r in df.select(pf.location_or_unknown("l")).collect()] == ["Paris", "Unknown", "Unknown", "  "]


def test_engagement_is_null_on_overflow_or_null(spark):
    df = spark.createDataFrame([(1, 2), (None, 2), (2_000_000_000, 2_000_000_000), (-5, 3)], "a int, b int")
    got = [tuple(r) for r in df.select(pf.engagement("a", "b"), pf.wide_engagement("a", "b")).collect()]
    assert got == [(3, 3), (None, None), (None, 4_000_000_000), (-2, -2)]


def test_event_time_layouts(spark):
    cases = {
        "Sun Feb 01 05:30:00 +0530 2026": dt.datetime(2026, 2, 1, 0, 0, tzinfo=UTC),
        "Sun Feb 01 00:03:31 +0000 2026": dt.datetime(2026, 2, 1, 0, 3, 31, tzinfo=UTC),
        "Sun Feb 01 05:00:00 -0700 2026": dt.datetime(2026, 2, 1, 12, 0, tzinfo=UTC),
        "Xyz Feb 02 10:00:00 +0000 2026": dt.datetime(2026, 2, 2, 10, 0, tzinfo=UTC),  # weekday not checked
        "Mon Feb 30 00:00:00 +0000 2026": None,
        "Mon Feb 02 25:00:00 +0000 2026": None,
        "Tue Feb 3 07:05:09 +0000 2026": None,
        "2026-02-03T10:11:12Z": None,
        "Sat, 07 Feb 2026 09:00:00 GMT": None,
        "1770000000": None,
        "": None,
        "yesterday": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r[0]: r[1] for r in df.select("t", pf.event_time("t")).collect()}
    for text, want in cases.items():
        have = got[text]
        assert (have.replace(tzinfo=UTC) if have else None) == (want.replace(tzinfo=None).replace(tzinfo=UTC) if want else None), text
    assert got[None] is None


def test_utc_calendar_parts_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("Mon Feb 02 01:30:00 +0000 2026",)], "t string").select(pf.event_time("t").alias("ts"))
        r = df.select(
            pf.utc_date("ts").alias("d"), pf.utc_hour_of_day("ts").alias("h"), pf.utc_weekday("ts").alias("w"),
            F.unix_seconds(pf.utc_hour_start("ts")).alias("hs"),
        ).collect()[0]
        assert (r.d, r.h, r.w) == (dt.date(2026, 2, 2), 1, "Mon")
        assert r.hs == int(dt.datetime(2026, 2, 2, 1, tzinfo=UTC).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_mentions(spark):
    texts = ["@Ana hi @bo_1 and x@not @@no @ok.", "tab\t@Tab\n@line", None, "@a@b @c"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(pf.mentions("t")).collect()]
    assert got == [["ana", "bo_1", "ok"], ["tab", "line"], None, ["a", "c"]]


def test_json_value_writes_nulls(spark):
    df = spark.createDataFrame([("x", None)], "a string, b int")
    text = df.select(pf.json_value("a", "b")).collect()[0][0]
    assert json.loads(text) == {"a": "x", "b": None}


def test_post_tags(spark):
    df = spark.createDataFrame([(["#a", "", None, "#a", "#B"],), (None,)], "t array<string>")
    got = [r[0] for r in df.select(pf.post_tags("t")).collect()]
    assert got == [["#a", "#B"], None]
