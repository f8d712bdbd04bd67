"""Tweet document files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.schemas import TWEET_SCHEMA


def read_tweets(spark: SparkSession, path: str, json_lines: bool = False) -> DataFrame:
    """Read tweet documents with the fixed document schema (no inference).

    By default every file is one JSON array of documents, read with ``multiLine``: Spark
    then gives each file to one task, so many moderate files parallelise and one huge file
    does not. ``json_lines=True`` reads one document per line, which Spark splits inside
    files. ``source_file`` is the name of the file each document came from.
    """
    reader = spark.read.schema(TWEET_SCHEMA).option("mode", "PERMISSIVE")
    if not json_lines:
        reader = reader.option("multiLine", True)
    docs = reader.json(path)
    return docs.select(*[F.col(f.name) for f in TWEET_SCHEMA.fields], F.col("_metadata.file_name").alias("source_file"))
