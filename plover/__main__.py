"""Command line: publish documents, run the ingest, the history job, all three in one, or the metrics report.

    python -m plover publish --documents /data/posts --kafka broker:9092
    python -m plover run     --documents /data/posts --log /data/messages --store /data/store --summaries /data/summaries --name 2026-03-01
    python -m plover ingest  --store /data/store --kafka broker:9092 [--max-offsets N] [--continuous]
    python -m plover ingest  --store /data/store --log /data/messages
    python -m plover history --store /data/store --summaries /data/summaries
    python -m plover metrics --store /data/store [--as-of 2026-03-01T00:00:00]

The session comes from ``spark-submit`` (or a local default); set ``spark.checkpoint.dir``
and the shuffle sizing there. Connection settings are passed on the command line.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("plover").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="plover")
    sub = parser.add_subparsers(dest="job", required=True)
    ing = sub.add_parser("ingest", help="stream the three topics into the stored tables")
    ing.add_argument("--store", required=True, help="folder of the stored tables")
    source = ing.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="Kafka bootstrap servers")
    source.add_argument("--log", help="folder of a Parquet message log")
    ing.add_argument("--max-offsets", type=int, default=None, help="messages per micro-batch (Kafka)")
    ing.add_argument("--max-files", type=int, default=None, help="files per micro-batch (file log)")
    ing.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    his = sub.add_parser("history", help="replace the user, hashtag and language summaries")
    his.add_argument("--store", required=True)
    his.add_argument("--summaries", required=True, help="folder for the summary tables")
    met = sub.add_parser("metrics", help="counts, extents, arrival rates, storage and analysis metrics")
    met.add_argument("--store", required=True)
    met.add_argument("--as-of", default=None, help="reference instant in UTC (default: now)")
    for name, text in (("publish", "send documents to the three topics"), ("run", "publish, ingest and summarise; the same name resumes")):
        job = sub.add_parser(name, help=text)
        job.add_argument("--documents", required=True, help="files of post documents, each one JSON array")
        job.add_argument("--json-lines", action="store_true", help="the files have one document a line")
        target = job.add_mutually_exclusive_group(required=True)
        target.add_argument("--kafka", help="Kafka bootstrap servers")
        target.add_argument("--log", help="folder of a Parquet message log")
        if name == "run":
            for option in ("--store", "--summaries", "--name"):
                job.add_argument(option, required=True)
    args = parser.parse_args(argv)

    from plover.plans.catalog import parquet_store

    spark = _session()
    if args.job in ("publish", "run"):
        from plover.operators.shapes import to_messages
        from plover.plans.flow import run_from_documents
        from plover.sources.messages import FileTransport, KafkaTransport
        from plover.sources.store import ParquetStore
        from plover.sources.tweet_files import read_tweets

        documents = read_tweets(spark, args.documents, args.json_lines)
        transport = KafkaTransport(args.kafka) if args.kafka else FileTransport(args.log)
        if args.job == "publish":
            transport.publish(to_messages(documents))
        else:
            summaries = ParquetStore(spark, args.summaries)
            run_from_documents(documents, transport, parquet_store(spark, args.store), summaries, args.name).show(truncate=False)
        return 0
    store = parquet_store(spark, args.store)
    if args.job == "ingest":
        from plover.sources.messages import FileTransport, KafkaTransport
        from plover.streaming.ingest import run_ingest

        if args.kafka:
            transport = KafkaTransport(args.kafka, max_offsets_per_trigger=args.max_offsets)
        else:
            transport = FileTransport(args.log, max_files_per_trigger=args.max_files)
        run_ingest(spark, transport, store, available_now=not args.continuous).show(truncate=False)
    elif args.job == "history":
        from plover.plans.history import history_summaries
        from plover.sources.store import ParquetStore

        history_summaries(spark, store, ParquetStore(spark, args.summaries)).show(truncate=False)
    else:
        from plover.plans.reporting import metrics_job

        for name, df in metrics_job(spark, args.store, args.as_of).items():
            print(name)
            df.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
