"""Benchmark decontamination: training documents that hold windows of test items.

Texts are lower-cased (A-Z only) and cut into words. Every run of ``words``
consecutive words of a test item is a window; an item with fewer words is one
window. The hashes of all windows are broadcast, every run of words in the
documents is looked up among them, and a hit counts once its words are compared.

The window table is broadcast only up to ``MAX_BROADCAST_WINDOWS`` rows; a
larger benchmark is joined by a shuffle on the window hash, with equal results.

Defined results: null and empty texts have no words, and no hits. Repeated items
count once by ``item_id``, items without an id not at all; repeated documents
each get the same result. Everything runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: About 30 MB of hashes, words and ids.
MAX_BROADCAST_WINDOWS = 200_000

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(text: Column) -> Column:
    """Lower-cased words: runs of letters a-z, digits and all non-ASCII characters."""
    text = F.coalesce(text, F.lit(""))
    # lower() would change other letters too, but is faster where there are none.
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.regexp_extract_all(lowered, F.lit(_WORD), F.lit(0))


def _hash(words: Column, at: Column, size: int) -> Column:
    return F.xxhash64(*(F.get(words, at + i) for i in range(size)))


def item_windows(items: DataFrame, words: int = 10) -> DataFrame:
    """Distinct windows of all items: ``size``, ``window`` (its words) and ``items`` (ids as text)."""
    cut = items.where("item_id is not null").select(F.col("item_id").cast("string").alias("item"), text_words(F.col("text")).alias("all"))
    cut = cut.where(F.size("all") > 0).withColumn("size", F.least(F.size("all"), F.lit(words)))
    starts = F.explode(F.sequence(F.lit(1), F.size("all") - F.col("size") + 1))
    return (
        cut.select("item", "size", "all", starts.alias("start"))
        .groupBy("size", F.slice("all", F.col("start"), F.col("size")).alias("window"))
        .agg(F.collect_set("item").alias("items"))
    )


def benchmark_hits(docs: DataFrame, items: DataFrame, words: int = 10) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``hits`` (0-based ``start`` and ``size`` in words) and ``items`` found."""
    windows = item_windows(items, words).cache()
    sizes = sorted(r.size for r in windows.select("size").distinct().collect())
    listed = windows.select(
        F.coalesce(*(F.when(F.col("size") == n, _hash(F.col("window"), F.lit(0), n)) for n in sizes or [words])).alias("key"),
        "size", "window", "items",
    )
    if windows.count() <= MAX_BROADCAST_WINDOWS:
        listed = F.broadcast(listed)
    cut = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text_words(F.col("text")).alias("all"))
    cut = cut.select("doc_id", "row", "all", F.size("all").alias("n_words"), F.posexplode_outer("all").alias("start", "word"))
    # A run that would pass the end of the text has no hash and meets nothing.
    runs = [F.when(F.col("start") + n <= F.col("n_words"), _hash(F.col("all"), F.col("start"), n)) for n in sizes or [words]]
    looked_up = cut.withColumn("run", runs[0] if len(runs) == 1 else F.explode(F.array(*runs)))
    found = looked_up.join(
        listed, (F.col("run") == F.col("key")) & (F.slice("all", F.col("start") + 1, F.col("size")) == F.col("window")), "left"
    )
    # Besides the hits, one row of each document stays, so that none is lost.
    found = found.where("size is not null or start is null or start = 0")
    hit = F.when(F.col("size").isNotNull(), F.struct("start", "size"))
    return found.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.greatest(F.first("n_words"), F.lit(0)).cast("long").alias("n_words"),
        F.sort_array(F.collect_set(hit)).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    ).drop("row")


def words_hit(hits: Column) -> Column:
    """Number of words that sorted ``hits`` cover, overlaps once."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def step(state: Column, hit: Column) -> Column:
        end = hit["start"] + hit["size"]
        new = F.greatest(end - F.greatest(hit["start"], state["end"]), F.lit(0))
        return F.struct(F.greatest(end, state["end"]).alias("end"), (state["n"] + new).alias("n"))

    return F.aggregate(hits, start, step, lambda state: state["n"])


def contamination(docs: DataFrame, items: DataFrame, words: int = 10) -> DataFrame:
    """Per document: words, words inside benchmark windows, items found and their digest, and whether any was found."""
    found = benchmark_hits(docs, items, words)
    return found.select(
        "doc_id",
        "n_words",
        words_hit(F.col("hits")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame, words: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window. Rows without a ``doc_id`` stay."""
    leaked = benchmark_hits(docs.where("doc_id is not null"), items, words).where(F.size("hits") > 0).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
