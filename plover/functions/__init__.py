"""Scalar column expressions."""

from plover.functions.columns import (
    NO_HASHTAG,
    UNKNOWN_LOCATION,
    bytes_to_mb,
    engagement,
    epoch_seconds,
    event_time,
    format_time,
    json_value,
    location_or_unknown,
    mentions,
    message_key,
    post_tags,
    primary_hashtag,
    recent_cutoff,
    seconds_between,
    utc_date,
    utc_hour_of_day,
    utc_hour_start,
    utc_minute_start,
    utc_offset,
    utc_weekday,
    utf8_text,
    wide_engagement,
)

__all__ = [
    "NO_HASHTAG",
    "UNKNOWN_LOCATION",
    "bytes_to_mb",
    "engagement",
    "epoch_seconds",
    "event_time",
    "format_time",
    "json_value",
    "location_or_unknown",
    "mentions",
    "message_key",
    "post_tags",
    "primary_hashtag",
    "recent_cutoff",
    "seconds_between",
    "utc_date",
    "utc_hour_of_day",
    "utc_hour_start",
    "utc_minute_start",
    "utc_offset",
    "utc_weekday",
    "utf8_text",
    "wide_engagement",
]
