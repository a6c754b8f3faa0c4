"""Substring deduplication by sliding spans of sentences.

Every run of ``SPAN`` consecutive sentences is hashed, and every shorter one of at
least ``MIN_WORDS`` words, as a long passage may hold few whole sentences. All runs
of all documents are compared. Where a run occurs again, after its first occurrence by
document and position, its sentences are removed; runs overlap, so a repeated
passage goes as a whole, wherever its context differs.

Defined results: a text of fewer sentences is one run, whatever its words. Null and empty texts have
no sentences and stay as they are. White space around sentences does not count
in comparisons, and is removed with them. Rows that repeat a ``doc_id`` are taken
for the same document. Rows without one come last, as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.session import materialize

#: Consecutive sentences that must repeat.
SPAN = 3
#: Words from which on fewer sentences are enough.
MIN_WORDS = 15

_SENTENCE = r"[^.!?\n]*[.!?\n]+\s*|[^.!?\n]+"
_SPACE = " \t\n\x0b\f\r"


def sentences(text: Column) -> Column:
    """Pieces of a text that end after sentence marks or line breaks; joined, they are the text."""
    return F.regexp_extract_all(text, F.lit(_SENTENCE), F.lit(0))


def repeated_runs(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """``doc_id``, 0-based ``start`` and ``size`` of every run that occurs earlier, in the corpus or the document."""
    bare = lambda x: F.btrim(x, F.lit(_SPACE))
    cut = docs.select("doc_id", F.transform(sentences(F.col("text")), bare).alias("said")).where(F.size("said") > 0)
    cut = cut.withColumn("words", F.transform("said", lambda x: F.size(F.split(x, r"\s+"))))
    every = F.sequence(F.lit(0), F.size("said") - 1)

    def runs_from(start: Column) -> Column:
        """Sizes of the runs that begin at a sentence."""
        words = lambda size: sum((F.get("words", start + i) for i in range(1, size)), F.get("words", start))
        whole = lambda size: (start == 0) & (F.size("said") == size)
        counts = lambda size: F.lit(True) if size == span else whole(size) | (words(size) >= MIN_WORDS)
        sizes = [F.when((start + size <= F.size("said")) & counts(size), F.struct(start.alias("start"), F.lit(size).alias("size"))) for size in range(1, span + 1)]
        return F.array_compact(F.array(*sizes))

    at = F.inline(F.flatten(F.transform(every, runs_from)))
    run = [F.when(F.col("size") > i, F.get("said", F.col("start") + i)) for i in range(span)]
    # Two hashes: with one of 64 bits, unequal runs of a large corpus would meet.
    runs = cut.select("doc_id", "said", at).select("doc_id", "start", "size", F.xxhash64(*run).alias("hash"), F.hash(*run).alias("check"))
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "start")
    first = runs.groupBy("hash", "check").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Written, the repeated runs meet the others in a join that Spark can split where a run is common.
    first = materialize(first, "repeated-runs")
    return runs.join(first, ["hash", "check"]).where(order != F.col("first")).select("doc_id", "start", "size")


def _removed(runs: Column) -> Column:
    """Sorted runs merged into stretches ``from``, ``to`` (excluded) of sentences."""
    none = F.array().cast("array<struct<from:int,to:int>>")

    def add(stretches: Column, run: Column) -> Column:
        last, end = F.try_element_at(stretches, F.lit(-1)), run["start"] + run["size"]
        new = lambda a, b: F.array(F.struct(a.alias("from"), b.alias("to")))
        joins = (F.size(stretches) > 0) & (run["start"] <= last["to"])
        return F.when(joins, F.concat(F.slice(stretches, 1, F.size(stretches) - 1), new(last["from"], F.greatest(last["to"], end)))).otherwise(
            F.concat(stretches, new(run["start"], end))
        )

    return F.aggregate(runs, none, add)


def without_repeated_spans(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """``docs`` with the kept ``text``, and with ``n_sentences``, ``n_removed`` sentences and ``n_spans`` removed stretches."""
    by_doc = repeated_runs(docs, span).groupBy(F.col("doc_id").alias("of")).agg(F.sort_array(F.collect_set(F.struct("start", "size"))).alias("runs"))
    marked = by_doc.select("of", _removed(F.col("runs")).alias("gone"))
    whole = docs.select(F.struct("*").alias("doc"))
    joined = whole.join(marked, F.col("doc.doc_id").eqNullSafe(F.col("of")), "left")
    found = joined.withColumn("said", F.coalesce(sentences(F.col("doc.text")), F.array().cast("array<string>")))
    found = found.withColumn("pieces", F.size("said"))
    # What is kept lies between the stretches.
    edges = F.concat(F.array(F.struct(F.lit(0).alias("from"), F.lit(0).alias("to"))), F.col("gone"))
    following = F.concat(F.transform("gone", lambda x: x["from"]), F.array(F.col("pieces")))
    kept = F.zip_with(edges, following, lambda x, until: F.array_join(F.slice("said", x["to"] + 1, F.greatest(until - x["to"], F.lit(0))), ""))
    removed = F.aggregate("gone", F.lit(0), lambda n, x: n + F.least(x["to"], F.col("pieces")) - x["from"])
    made = {
        "text": F.when(F.col("gone").isNotNull(), F.array_join(kept, "")).otherwise(F.col("doc.text")),
        "n_sentences": F.col("pieces").cast("long"),
        "n_removed": F.coalesce(removed, F.lit(0)).cast("long"),
        "n_spans": F.coalesce(F.size("gone"), F.lit(0)).cast("long"),
    }
    others = [F.col("doc")[c].alias(c) for c in docs.columns if c not in made]
    return found.select(*others, *(value.alias(name) for name, value in made.items()))
