"""Message decoding and reject reasons against a plain-Python reading of the same bytes."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from plover.operators import decode as dec
from plover.schemas import ANALYTICS, PROCESSED, RAW

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
INT_RANGE = (-(2**31), 2**31 - 1)

# Made-up message values for the test, including deliberately broken ones.
RAW_VALUES = [
    b'{"id_str": "1", "text": "hi", "created_at": "Sun Feb 01 00:00:00 +0000 2026", "hashtags": "#a", '
    b'"user_id": "9", "user_name": "ana", "retweet_count": 1, "favorite_count": 2, "lang": "en"}',
    b'{"id_str": "2", "retweet_count": "7"}',
    b'{"id_str": "3", "favorite_count": 3000000000}',
    b'{"id_str": "4", "hashtags": ["#x", "#y"], "extra": 1}',
    b'{"id_str": "10", "user_id": {"a": [1, 2]}, "text": "[not an array]", "lang": {"k": "v"}}',
    b'{"id_str": "11", "hashtags": ["#caf\\u00e9", "x]y"]}',
    b'{"id_str": "5", "user_name": "' + b"n" * 51 + b'"}',
    b'{"id_str": "6", "text": "bad \xff bytes"}',
    b'{"text": "no id"}',
    b"{}",
    b"null",
    b"{bad",
    b'{"id_str": "7"',
    b"[1, 2]",
    b"",
    None,
    b"   ",
    b'{"id_str": "8", "lang": "' + "é".encode() * 10 + b'"}',
    b'{"id_str": "9", "lang": "' + "é".encode() * 11 + b'"}',
]


def python_decode(value: bytes | None, shape):
    """(fields, corrupt, empty) as the shape's reader must produce them."""
    names = shape.names
    if value is None or len(value) == 0:
        return {n: None for n in names}, False, True
    try:
        obj = json.loads(value.decode("utf-8", errors="replace"))
    except ValueError:
        return {n: None for n in names}, True, False
    if not isinstance(obj, dict):
        return {n: None for n in names}, True, False
    out, corrupt = {}, False
    for c in shape.columns:
        v = obj.get(c.name)
        if v is None:
            out[c.name] = None
        elif c.type == "int":
            ok = isinstance(v, int) and not isinstance(v, bool) and INT_RANGE[0] <= v <= INT_RANGE[1]
            out[c.name] = v if ok else None
            corrupt |= not ok
        elif isinstance(v, str):
            out[c.name] = v
        else:
            out[c.name] = json.dumps(v)  # the messages here write nested values this way
    return out, corrupt, False


def python_reason(fields, corrupt, empty, key, shape):
    if empty:
        return "empty"
    if corrupt:
        return "corrupt"
    if (shape.post_id and fields[shape.post_id] is None) or (not shape.post_id and key is None):
        return "missing_key"
    if any(fields[c] is not None and len(fields[c]) > w for c, w in shape.widths.items()):
        return "too_long"
    return None


def _messages(spark, topic, values, keys=None):
    keys = keys or [f"k{i}".encode() for i in range(len(values))]
    rows = [(keys[i], v, topic, 0, i, T0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")


@pytest.mark.parametrize("shape", [RAW, PROCESSED, ANALYTICS], ids=lambda s: s.name)
def test_decode_matches_python(spark, shape):
    values = RAW_VALUES
    keys = [f"k{i}".encode() if i % 5 else None for i in range(len(values))]
    got = {r["offset"]: r for r in dec.decode_messages(_messages(spark, shape.topic, values, keys), shape).collect()}
    assert len(got) == len(values)
    for i, v in enumerate(values):
        fields, corrupt, empty = python_decode(v, shape)
        row = got[i]
        assert {n: row[n] for n in shape.names} == fields, (i, v)
        assert row["corrupt"] == corrupt, (i, v)
        key = keys[i].decode() if keys[i] is not None else None
        assert row["reason"] == python_reason(fields, corrupt, empty, key, shape), (i, v)


def test_other_topics_are_ignored(spark):
    msgs = _messages(spark, "processed_tweets", RAW_VALUES[:3])
    assert dec.decode_messages(msgs, RAW).count() == 0


def test_invalid_key_bytes_become_replacement_characters(spark):
    msgs = _messages(spark, "analytics", [b"{}"], keys=[b"analytics_\xff1"])
    row = dec.decode_messages(msgs, ANALYTICS).collect()[0]
    assert row["key"] == "analytics_�1" and row["reason"] is None


def test_rejects_by_reason_shares(spark):
    msgs = _messages(spark, "raw_tweets", RAW_VALUES)
    rows = {(r.topic, r.reason): (r.messages, r.share) for r in dec.rejects_by_reason(msgs).collect()}
    total = len(RAW_VALUES)
    expected = {}
    for v in RAW_VALUES:
        f, c, e = python_decode(v, RAW)
        reason = python_reason(f, c, e, "k", RAW)
        if reason:
            expected[reason] = expected.get(reason, 0) + 1
    assert {r: n for (_, r), (n, _) in rows.items()} == expected
    for (_, r), (n, share) in rows.items():
        assert share == pytest.approx(n / total)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_decode_of_every_stored_message_matches_python(spark, data_dir, sf):
    messages = spark.read.parquet(f"{data_dir}/{sf}/messages.parquet")
    raw = {(r.topic, r.partition, r.offset): (r.key, r.value) for r in messages.collect()}
    for shape in (RAW, PROCESSED, ANALYTICS):
        for row in dec.decode_messages(messages, shape).collect():
            key, value = raw[(row.topic, row.partition, row.offset)]
            fields, corrupt, empty = python_decode(bytes(value) if value is not None else None, shape)
            text_key = bytes(key).decode("utf-8", errors="replace") if key is not None else None
            assert {n: row[n] for n in shape.names} == fields
            assert (row.corrupt, row.key) == (corrupt, text_key)
            assert row.reason == python_reason(fields, corrupt, empty, text_key, shape)


def python_event_time(text):
    """The post time layout read with the standard library; None for anything else."""
    import re

    if text is None or not re.fullmatch(
        r"[A-Za-z]{3} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}", text
    ):
        return None
    try:
        return dt.datetime.strptime(text[4:], "%b %d %H:%M:%S %z %Y")
    except ValueError:
        return None


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_late_arrivals_match_python(spark, data_dir, sf):
    import math

    from plover.operators.quality import late_arrivals

    messages = spark.read.parquet(f"{data_dir}/{sf}/messages.parquet")
    want = {}
    for r in messages.collect():
        shape = {s.topic: s for s in (RAW, PROCESSED, ANALYTICS)}.get(r.topic)
        if shape is None:
            continue
        fields, _, _ = python_decode(bytes(r.value) if r.value is not None else None, shape)
        post = python_event_time(fields[shape.time_column])
        timed, late, worst = want.get(r.topic, (0, 0, None))
        if post is not None:
            delay = math.floor((r.timestamp.replace(tzinfo=dt.timezone.utc) - post).total_seconds())
            timed, late, worst = timed + 1, late + (delay > 3600), delay if worst is None else max(worst, delay)
        want[r.topic] = (timed, late, worst)
    got = {r.topic: (r.timed, r.late, r.max_delay_seconds) for r in late_arrivals(messages).collect()}
    assert got == want


@pytest.mark.parametrize("nested", ['["' + "x" * 20000 + '"]', "[" + ", ".join(["1"] * 20000) + "]", '{"a": "' + r"\"" * 20000 + '"}'])
def test_long_nested_values_are_kept_as_text(spark, nested):
    """The nested values are made up for the test."""
    value = f'{{"id_str": "1", "text": {nested}}}'.encode()
    row = dec.decode_messages(_messages(spark, RAW.topic, [value]), RAW).first()
    assert row["text"] == nested
