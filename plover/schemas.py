"""Declared schemas: the nested tweet document and the three flat shapes.

Each flat shape is declared once here. Message decoding, table creation, width
validation and the per-topic message keys are all derived from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

USER_SCHEMA = T.StructType(
    [
        T.StructField("id_str", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("followers_count", T.IntegerType()),
        T.StructField("location", T.StringType()),
    ]
)

# The tweet document as it appears in the input files.
TWEET_SCHEMA = T.StructType(
    [
        T.StructField("id_str", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("user", USER_SCHEMA),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("favorite_count", T.IntegerType()),
        T.StructField("lang", T.StringType()),
    ]
)

# Messages as a broker delivers them (the Kafka source's columns, minus the extras).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType()}


@dataclass(frozen=True)
class Column:
    name: str
    type: str = "string"
    width: int | None = None  # maximum length in characters, for strings stored with a width


@dataclass(frozen=True)
class Shape:
    """One flat record shape: its topic, its table and its columns."""

    name: str
    topic: str
    table: str
    key_prefix: str
    columns: tuple[Column, ...]
    post_id: str | None  # column holding the post id, None when the shape has none
    time_column: str  # column holding the post time text
    table_extra: tuple[Column, ...] = field(default=())  # stored-only columns, placed first

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def value_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, _TYPES[c.type]) for c in self.columns])

    @property
    def table_columns(self) -> tuple[Column, ...]:
        return self.table_extra + self.columns

    @property
    def table_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, _TYPES[c.type]) for c in self.table_columns])

    @property
    def widths(self) -> dict[str, int]:
        return {c.name: c.width for c in self.columns if c.width is not None}

    @property
    def dedup_key(self) -> str:
        """Column that identifies one stored record: the post id, or the message key."""
        return self.post_id or "source_key"


RAW = Shape(
    name="raw",
    topic="raw_tweets",
    table="raw_tweets",
    key_prefix="raw_",
    columns=(
        Column("id_str", width=20),
        Column("text"),
        Column("created_at", width=50),
        Column("hashtags", width=255),
        Column("user_id", width=20),
        Column("user_name", width=50),
        Column("retweet_count", "int"),
        Column("favorite_count", "int"),
        Column("lang", width=10),
    ),
    post_id="id_str",
    time_column="created_at",
)

PROCESSED = Shape(
    name="processed",
    topic="processed_tweets",
    table="processed_tweets",
    key_prefix="proc_",
    columns=(
        Column("tweet_id", width=20),
        Column("text"),
        Column("user", width=50),
        Column("hashtags", width=255),
        Column("timestamp", width=50),
        Column("retweets", "int"),
        Column("likes", "int"),
    ),
    post_id="tweet_id",
    time_column="timestamp",
)

ANALYTICS = Shape(
    name="analytics",
    topic="analytics",
    table="analytics_data",
    key_prefix="analytics_",
    columns=(
        Column("timestamp", width=50),
        Column("user_id", width=20),
        Column("username", width=50),
        Column("followers", "int"),
        Column("engagement", "int"),
        Column("language", width=10),
        Column("location", width=100),
    ),
    post_id=None,
    time_column="timestamp",
    table_extra=(Column("id", "bigint"), Column("source_key")),
)

SHAPES: tuple[Shape, ...] = (RAW, PROCESSED, ANALYTICS)
BY_TOPIC = {s.topic: s for s in SHAPES}
BY_TABLE = {s.table: s for s in SHAPES}
BASE_TABLES = tuple(s.table for s in SHAPES)

# Posts moved out of the raw table keep all columns but the text.
ARCHIVE = "raw_tweets_archive"
ARCHIVE_SCHEMA = T.StructType([f for f in RAW.table_schema.fields if f.name != "text"])

# What belongs to erased accounts, by kind: ``user_id``, ``screen_name`` or ``post_id``.
ERASED = "erased_accounts"
ERASED_SCHEMA = T.StructType([T.StructField("kind", T.StringType()), T.StructField("value", T.StringType())])

# Summary tables written by the history job.
USER_SUMMARY = "user_metrics_summary"
HASHTAG_SUMMARY = "hashtag_metrics_summary"
LANGUAGE_SUMMARY = "language_metrics_summary"
