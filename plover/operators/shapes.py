"""Flatten nested tweet documents into the three flat shapes and into topic messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.functions import engagement, json_value, location_or_unknown, message_key, primary_hashtag
from plover.schemas import ANALYTICS, PROCESSED, RAW, Shape


def _user(field: str) -> Column:
    return F.col("user").getField(field)


def raw_columns() -> list[Column]:
    return [
        F.col("id_str"),
        F.col("text"),
        F.col("created_at"),
        primary_hashtag("hashtags").alias("hashtags"),
        _user("id_str").alias("user_id"),
        _user("screen_name").alias("user_name"),
        F.col("retweet_count"),
        F.col("favorite_count"),
        F.col("lang"),
    ]


def processed_columns() -> list[Column]:
    return [
        F.col("id_str").alias("tweet_id"),
        F.col("text"),
        _user("screen_name").alias("user"),
        primary_hashtag("hashtags").alias("hashtags"),
        F.col("created_at").alias("timestamp"),
        F.col("retweet_count").alias("retweets"),
        F.col("favorite_count").alias("likes"),
    ]


def analytics_columns() -> list[Column]:
    return [
        F.col("created_at").alias("timestamp"),
        _user("id_str").alias("user_id"),
        _user("screen_name").alias("username"),
        _user("followers_count").alias("followers"),
        engagement("retweet_count", "favorite_count").alias("engagement"),
        F.col("lang").alias("language"),
        location_or_unknown(_user("location")).alias("location"),
    ]


SHAPE_COLUMNS = {RAW.name: raw_columns, PROCESSED.name: processed_columns, ANALYTICS.name: analytics_columns}


def to_raw(tweets: DataFrame) -> DataFrame:
    """Nine-column raw shape: the user's id and screen name and the first hashtag."""
    return tweets.select(*raw_columns())


def to_processed(tweets: DataFrame) -> DataFrame:
    """Seven-column processed shape: post id, text, screen name, first tag, time text, counters."""
    return tweets.select(*processed_columns())


def to_analytics(tweets: DataFrame) -> DataFrame:
    """Seven-column analytics shape: user fields, engagement, language, location or Unknown."""
    return tweets.select(*analytics_columns())


def to_shape(tweets: DataFrame, shape: Shape) -> DataFrame:
    return tweets.select(*SHAPE_COLUMNS[shape.name]())


def _message(shape: Shape) -> Column:
    cols = SHAPE_COLUMNS[shape.name]()
    return F.struct(
        F.lit(shape.topic).alias("topic"),
        message_key(shape.key_prefix, F.col("id_str")).alias("key"),
        json_value(*cols).alias("value"),
    )


def to_messages(tweets: DataFrame) -> DataFrame:
    """Fan each document out to its three keyed JSON messages, in one scan of the input.

    Output columns: ``topic``, ``key`` and ``value`` as strings. Nothing is dropped or
    deduplicated: a repeated document is published again, as the producer would.
    """
    return tweets.select(F.inline(F.array(*[_message(s) for s in (RAW, PROCESSED, ANALYTICS)])))
