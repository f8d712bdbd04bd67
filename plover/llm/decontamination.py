"""Finding benchmark passages in documents by winnowing, with built-in functions alone.

A passage counts once it shares a window of words with a benchmark item. Each window's
fingerprint is the lowest hash of the shorter word runs in it, so equal windows have equal
fingerprints, wherever they stand. The document windows whose fingerprint the benchmark has are
then extended to the whole window and compared word by word, so chance hits don't count and no
shared window is missed.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.llm.rows import beside, read_table, text_part
from plover.llm.texts import lower_ascii

WINDOW = 10
GRAM = 5
#: Words are runs of these characters: digits, lower-case letters and all beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Pairs of benchmark window and item that are broadcast at a time; a larger benchmark takes several passes.
BLOCK_PAIRS = 200_000


def words(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _indexes(n: Column) -> Column:
    """0 to n - 1; nothing if n isn't above 0."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def fingerprints(hashes: str, length: int) -> Column:
    """The fingerprint of each window of so many words; windows too short for runs are their own run."""
    gram = GRAM if length == WINDOW else length
    run = lambda i: F.xxhash64(*(F.get(F.col(hashes), i + k) for k in range(gram)))
    runs = F.transform(_indexes(F.size(hashes) - gram + 1), run)
    width = length - gram + 1
    if width == 1:
        return runs
    # The runs are named by a lambda variable, so that they are hashed once and not once for each window.
    low = lambda r: F.transform(_indexes(F.size(r) - width + 1), lambda i: F.least(*(F.get(r, i + k) for k in range(width))))
    return F.get(F.transform(F.array(runs), low), F.lit(0))


def benchmark_windows(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """(length, item, window, fingerprint) for each distinct window; an item of fewer words is one window."""
    items = benchmark.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item"), words(F.col(text_col)).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    starts = items.select("item", "words", "length", F.explode_outer(_indexes(F.size("words") - F.col("length") + 1)).alias("start"))
    found = starts.select("item", "length", F.slice("words", F.col("start") + 1, F.col("length")).alias("words"))
    hashed = found.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    own = F.coalesce(*(F.when(F.col("length") == n, F.get(fingerprints("hashes", n), F.lit(0))) for n in range(1, WINDOW + 1)))
    return hashed.select("length", "item", F.array_join("words", " ").alias("window"), own.alias("fingerprint")).distinct()


def _hits(docs: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """A row for each document, and one for each of its windows that the benchmark has."""
    known = F.broadcast(windows.select("length", "fingerprint").distinct())
    items = F.broadcast(windows.groupBy("length", "window").agg(F.sort_array(F.collect_set("item")).alias("items")))
    marked = docs.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    # The first mark of a document stands for the document itself.
    marks = [F.struct(F.lit(n).alias("length"), F.concat(F.array(F.lit(0).cast("long")), fingerprints("hashes", n)).alias("marks")) for n in lengths]
    marked = marked.select("doc_id", "part", "words", F.array(*marks).alias("by_length"))
    # The outer forms, as for the others Spark filters on the array's size first, and makes the array again for that.
    each = marked.select("doc_id", "part", "words", F.inline_outer("by_length"))
    each = each.select("doc_id", "part", "words", "length", F.posexplode_outer("marks").alias("at", "fingerprint"))
    seeds = each.join(known.withColumn("seed", F.lit(True)), ["length", "fingerprint"], "left").where("at = 0 or seed")
    window = F.when(F.col("at") > 0, F.array_join(F.slice("words", F.greatest("at", F.lit(1)), F.col("length")), " "))
    extended = seeds.select("doc_id", "part", F.size("words").alias("n_words"), "at", "length", window.alias("window"))
    return extended.join(items, ["length", "window"], "left").where("at = 0 or items is not null")


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """(doc_id, part, n_words, n_hit, items) for each document: the words inside benchmark windows, and whose they are.

    Null and empty texts have no words and no hits; items without an id or without words match nothing.
    Rows equal in id and text are one document. part tells others apart that share an id.
    """
    windows = benchmark_windows(benchmark, item_col, item_text_col).checkpoint()
    sizes = windows.groupBy("length").count().collect()  # a row for each length up to WINDOW
    lengths = [r["length"] for r in sizes] or [WINDOW]
    blocks = max(1, ceil(sum(r["count"] for r in sizes) / BLOCK_PAIRS))
    own = docs.select(F.col(id_col).alias("doc_id"), text_part(F.col(text_col)).alias("part"), words(F.col(text_col)).alias("words"))
    block = F.pmod(F.xxhash64("window", "item"), F.lit(blocks))
    hits = reduce(DataFrame.unionByName, [_hits(own, windows.where(block == k) if blocks > 1 else windows, lengths) for k in range(blocks)])
    spans = F.collect_set(F.when(F.col("at") > 0, F.struct((F.col("at") - 1).alias("start"), (F.col("at") - 1 + F.col("length")).alias("end"))))
    found = hits.groupBy("doc_id", "part").agg(F.max("n_words").alias("n_words"), spans.alias("spans"), F.collect_set("items").alias("items"))
    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    add = lambda a, s: F.struct(F.greatest(a["end"], s["end"]).alias("end"), (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("n"))
    return found.select(
        "doc_id", "part", F.col("n_words").cast("long").alias("n_words"),
        F.aggregate(F.array_sort("spans"), none, add, lambda a: a["n"]).cast("long").alias("n_hit"),
        F.array_distinct(F.flatten("items")).alias("items"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of docs that share no window with the benchmark."""
    hit = benchmark_hits(docs, benchmark, id_col, text_col).where("n_hit > 0").select("doc_id", "part", F.lit(True).alias("hit"))
    return beside(docs, hit, id_col, text_col).where("hit is null").select("row.*")


def benchmark_overlap(spark, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and a digest of the items they come from."""
    found = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
