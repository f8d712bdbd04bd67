"""Repairs of diverted messages against plain Python, and what sending them again leaves on the topics."""

from __future__ import annotations

import json
import re

import pytest
from test_ingest import append_log, log_rows

from plover.operators.decode import rejected_messages
from plover.operators.repair import repair_messages
from plover.plans.catalog import TABLE_SCHEMAS, parquet_store
from plover.plans.resend import UNREPAIRED, resend_repaired
from plover.schemas import BY_TOPIC, RAW, SHAPES
from plover.sources.messages import FileTransport
from plover.sources.store import ParquetStore
from plover.streaming import ingest


def repaired_value(topic: str, key: bytes | None, value: bytes | None) -> dict | None:
    shape, key = BY_TOPIC[topic], None if key is None else key.decode(errors="replace")
    try:
        sent = json.loads((value or b"").decode(errors="replace"))
    except ValueError:
        return None
    if not isinstance(sent, dict) or (shape.post_id is None and key is None):
        return None
    new = {}
    for column in shape.columns:
        field = sent.get(column.name)
        if column.type == "int":
            if isinstance(field, str) and re.fullmatch("-?[0-9]+", field):
                field = int(field)
            if field is not None and (type(field) is not int or not -(2**31) <= field < 2**31):
                return None
        elif field is not None:
            field = field if isinstance(field, str) else json.dumps(field)
            if column.width and len(field) > column.width:
                if column.name in ("id_str", "tweet_id", "user_id"):
                    return None
                field = field[: column.width]
        elif column.name == shape.post_id and key and key.startswith(shape.key_prefix):
            field = key[len(shape.key_prefix) :]
        new[column.name] = field
    if shape.post_id and new[shape.post_id] is None:
        return None
    return new if any(v is not None for c, v in new.items() if c != shape.post_id) else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repairs_match_plain_python(spark, data_dir, folder):
    messages = parquet_store(spark, f"{data_dir}/{folder}").read("messages")
    listed = sorted(tuple(r) for r in rejected_messages(messages).collect())
    found = repair_messages(messages).collect()
    assert sorted((r.topic, r.partition, r.offset, r.reason) for r in found) == listed
    for r in found:
        expected = repaired_value(r.topic, r.sent_key, r.sent_value)
        assert (json.loads(r.value) if r.value else None) == expected, r
        assert r.repaired == (expected is not None)
    assert {r.repaired for r in found} == {True, False}


def message(key: str, **fields) -> tuple:
    return key, json.dumps(fields).encode(), 0, 0


def test_repaired_messages_are_sent_once_and_stored(spark, scratch):
    log, store = FileTransport(f"{scratch}/log"), ParquetStore(spark, f"{scratch}/store", dict(TABLE_SCHEMAS))
    # Messages made up for this test.
    sent = [
        message("raw_1", id_str="1", text="good", retweet_count=1),
        message("raw_2", id_str="2", text="number as text", retweet_count="7"),
        message("raw_2", id_str="2", text="number as text", retweet_count="7"),
        message("raw_3", text="no id", lang="a language of many letters"),
        message("raw_4", id_str="4", retweet_count="many"),
        message("raw_5", id_str=None),
    ]
    append_log(spark, log, log_rows(RAW.topic, sent))
    for shape in SHAPES[1:]:
        append_log(spark, log, log_rows(shape.topic, [message(f"{shape.key_prefix}1", tweet_id="1", timestamp="x")]))
    for _ in range(3):
        assert resend_repaired(spark, log, store).where("repaired").count() == 3
        assert log.read(spark, RAW.topic).count() == len(sent) + 2
        assert store.read(UNREPAIRED).count() == 2
    ingest.run_ingest(spark, log, store)
    rows = {r.id_str: r for r in store.read(RAW.table).collect()}
    assert sorted(rows) == ["1", "2", "3"]
    assert rows["2"].retweet_count == 7 and rows["3"].lang == "a language"
