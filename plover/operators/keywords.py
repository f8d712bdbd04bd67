"""Words that mark a group's posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.operators.sequences import null_safe_join

# Names, tags and links: pieces between white space that start like one.
NOT_PROSE = r"(?U)(?<!\S)(?:[@#]|https?://)\S*+"
# The longest runs of letters with their combining marks, in any script.
WORD = r"[\p{L}\p{M}]++"


def post_words(text: Column) -> Column:
    """The distinct lower-cased words of a text, without names, tags and links."""
    prose = F.regexp_replace(text, NOT_PROSE, " ")
    return F.array_distinct(F.transform(F.regexp_extract_all(prose, F.lit(WORD), 0), F.lower))


def language_keywords(raw: DataFrame) -> DataFrame:
    """Per language and word: the language's posts with it, and their share over that of all posts.

    Null is a language of its own. Posts without text don't count; those without any word count in
    both shares. Words are added up per task before they are shuffled, and a word's total comes from
    its few rows by language, so neither a common word nor a common language fills a task.
    """
    posts = raw.where(F.col("text").isNotNull())
    languages = posts.groupBy("lang").agg(F.count("*").alias("_lang_posts"))
    total = languages.agg(F.sum("_lang_posts"))
    words = posts.select("lang", F.explode(post_words(F.col("text"))).alias("word"))
    counted = words.groupBy("lang", "word").agg(F.count("*").alias("posts"))
    everywhere = counted.withColumn("_word_posts", F.sum("posts").over(Window.partitionBy("word")))
    share = F.col("posts") / F.col("_lang_posts")
    return null_safe_join(everywhere, languages, ["lang"], how="inner").select(
        "lang", "word", "posts", (share / (F.col("_word_posts") / total.scalar())).alias("lift")
    )
