"""Column expressions shared by the operators.

Every function returns a built-in Spark ``Column``: nothing here runs Python per row,
so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_HASHTAG = "NoHashtag"
UNKNOWN_LOCATION = "Unknown"

# Post time text as the platform writes it: "Sun Feb 01 00:03:31 +0000 2026".
# Weekday (three letters, not checked against the date), English month, two-digit
# day, 24-hour time, signed four-digit UTC offset, four-digit year.
TWEET_TIME_PATTERN = (
    r"^[A-Za-z]{3} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} "
    r"[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}\z"
)
# Spark refuses weekday names when parsing, so the parse starts after "Www ".
TWEET_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"

# A mention: "@" at the start of the text or after white space, then the longest run of
# ASCII letters, digits and underscores.
MENTION_PATTERN = r"(?U)(?<!\S)@([A-Za-z0-9_]+)"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
BYTES_PER_MB = 1024 * 1024


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def primary_hashtag(tags: Column | str) -> Column:
    """First element of a tag list as given; ``NoHashtag`` for a null or empty list."""
    tags = _c(tags)
    return F.when(F.size(tags) > 0, F.get(tags, 0)).otherwise(F.lit(NO_HASHTAG))


def location_or_unknown(location: Column | str) -> Column:
    """``Unknown`` for a null or exactly empty location; white space is kept."""
    return F.coalesce(F.nullif(_c(location), F.lit("")), F.lit(UNKNOWN_LOCATION))


def engagement(retweets: Column | str, likes: Column | str) -> Column:
    """Retweets plus likes as a 32-bit int; null if either is null or the sum overflows."""
    return F.try_add(_c(retweets), _c(likes))


def wide_engagement(retweets: Column | str, likes: Column | str) -> Column:
    """Retweets plus likes as a 64-bit sum, which cannot overflow for two ints."""
    return _c(retweets).cast("bigint") + _c(likes).cast("bigint")


def message_key(prefix: str, post_id: Column | str) -> Column:
    """Topic key such as ``raw_<id>``; null when the id is null."""
    return F.concat(F.lit(prefix), _c(post_id))


def json_value(*cols: Column | str) -> Column:
    """Record as a JSON object with every field present, nulls written as null."""
    return F.to_json(F.struct(*[_c(c) for c in cols]), {"ignoreNullFields": "false"})


def utf8_text(b: Column | str) -> Column:
    """Bytes read as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_c(b).cast("string"))


def event_time(text: Column | str) -> Column:
    """Parse a post time text to a UTC instant; null for any other layout or an impossible value."""
    text = _c(text)
    return F.when(
        text.rlike(TWEET_TIME_PATTERN),
        F.try_to_timestamp(F.substring(text, 5, 26), F.lit(TWEET_TIME_FORMAT)),
    )


def utc_offset(text: Column | str) -> Column:
    """The ``+hhmm`` offset of a post time text (only meaningful where ``event_time`` is not null)."""
    return F.substring(_c(text), 21, 5)


def epoch_seconds(ts: Column | str) -> Column:
    return F.unix_seconds(_c(ts))


def utc_hour_start(ts: Column | str) -> Column:
    """First instant of the UTC hour containing ``ts``, independent of the session time zone."""
    s = epoch_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(SECONDS_PER_HOUR)))


def utc_minute_start(ts: Column | str) -> Column:
    s = epoch_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(60)))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_hour_of_day(ts: Column | str) -> Column:
    return (F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR)).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """English three-letter weekday of the UTC date of ``ts``."""
    return F.date_format(utc_date(ts), "EEE")


def recent_cutoff(as_of: Column, lookback: str = "1 hour") -> Column:
    """``as_of`` minus a lookback given as an interval text such as ``1 hour``."""
    return as_of - F.expr(f"INTERVAL {lookback}")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``; 0 when either is missing."""
    return F.coalesce(epoch_seconds(end) - epoch_seconds(start), F.lit(0).cast("bigint"))


def format_time(ts: Column | str) -> Column:
    return F.date_format(_c(ts), "yyyy-MM-dd HH:mm:ss")


def bytes_to_mb(b: Column | str) -> Column:
    return _c(b).cast("double") / F.lit(float(BYTES_PER_MB))


def mentions(text: Column | str) -> Column:
    """Array of lower-cased names mentioned in a text, in order, repeats kept."""
    return F.transform(
        F.regexp_extract_all(_c(text), F.lit(MENTION_PATTERN), 1), lambda m: F.lower(m)
    )


def post_tags(tags: Column | str) -> Column:
    """Distinct non-null, non-empty elements of a tag list."""
    return F.array_distinct(F.filter(_c(tags), lambda t: t.isNotNull() & (t != F.lit(""))))
