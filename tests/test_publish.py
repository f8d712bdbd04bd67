"""Shaping and publishing documents, and reading them back through the decoder."""

from __future__ import annotations

import json

from compare import assert_same_rows
from plover.operators import shapes
from plover.operators.decode import decode_messages
from plover.plans.catalog import parquet_store
from plover.schemas import SHAPES
from plover.sources.messages import FileTransport


def test_every_document_yields_three_messages(spark, data_dir):
    tweets = parquet_store(spark, f"{data_dir}/odd").read("tweets")
    msgs = shapes.to_messages(tweets)
    assert msgs.count() == 3 * tweets.count()
    for r in msgs.limit(30).collect():
        obj = json.loads(r.value)
        shape = {s.topic: s for s in SHAPES}[r.topic]
        assert list(obj) == shape.names
        assert r.key is None or r.key.startswith(shape.key_prefix)


def test_decode_undoes_publish(spark, data_dir, scratch):
    tweets = parquet_store(spark, f"{data_dir}/odd").read("tweets")
    log = FileTransport(scratch)
    log.publish(shapes.to_messages(tweets))
    for shape in SHAPES:
        decoded = decode_messages(log.read(spark, shape.topic), shape)
        assert decoded.where("corrupt").count() == 0
        assert_same_rows(decoded.select(*shape.names).collect(), shapes.to_shape(tweets, shape).collect())
