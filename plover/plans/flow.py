"""From post documents to summaries in one restartable run: publish, ingest, summarise."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from plover.operators.shapes import to_messages
from plover.plans.history import history_summaries
from plover.schemas import SHAPES
from plover.sources.messages import Transport
from plover.sources.store import TableStore, path_exists, read_text, write_text_atomically
from plover.streaming.ingest import count_rejects, run_ingest


def run_from_documents(documents: DataFrame, transport: Transport, store: TableStore, summaries: TableStore, run: str) -> DataFrame:
    """Publish the documents, ingest the topics and replace the summaries; an error in any stage ends the run.

    ``run`` names the run. Started again under the same name, it goes on after the last finished stage and
    publishes nothing twice. If publishing itself broke off, the documents are sent again as a whole: the
    ingest stores each key once, so the tables stay right, but rejected messages sent twice count twice.

    Returns per table: ``published`` messages, ``rejected`` ones, ``accepted`` rows and ``rows_after``.
    """
    spark = documents.sparkSession
    place = f"{store.checkpoint_location('runs', run)}/state.json"
    state = json.loads(read_text(spark, place)) if path_exists(spark, place) else {}

    def finished(stage: str, figures: dict | int) -> None:
        state[stage] = figures
        write_text_atomically(spark, place, json.dumps(state))

    def counts() -> dict:
        return {s.table: [store.read(s.table).count(), count_rejects(spark, store, s)] for s in SHAPES}

    if "before" not in state:
        for s in SHAPES:
            store.create_if_absent(s.table, s.table_schema)
        finished("before", counts())
    if "published" not in state:
        transport.publish(to_messages(documents))
        finished("published", documents.count())
    if "after" not in state:
        run_ingest(spark, transport, store)
        finished("after", counts())
    history_summaries(spark, store, summaries)
    rows = []
    for table, (after, rejected) in state["after"].items():
        before, rejected_before = state["before"][table]
        rows.append((table, state["published"], rejected - rejected_before, after - before, after))
    return spark.createDataFrame(rows, "table_name string, published bigint, rejected bigint, accepted bigint, rows_after bigint")
