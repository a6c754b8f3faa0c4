"""Near-duplicate documents by SimHash fingerprints and tables of pivot distances.

A document's 64-bit fingerprint takes the majority of each bit over the hashes
of its word shingles. Documents whose fingerprints differ in few bits are
linked, and linked documents form a group.

Links are found from precomputed Hamming distances to fixed reference
fingerprints, the pivots. The table holds these distances for each of
``max_bits + 3`` segments of a fingerprint. Fingerprints within ``max_bits`` of
each other agree in all but ``max_bits`` segments, so they have equal distances
there to every pivot: rows that share the distances of some three segments are
candidates. By the triangle inequality, whole distances to a pivot differ by at
most ``max_bits`` too, which discards the candidates whose largest coordinate
difference is more. The survivors are verified bit by bit. No link is missed.

Equal fingerprints are one row from the start, so copies make no pairs, and the
members of a candidate list that are near its smallest fingerprint are linked
through it alone.

Defined results: a null or empty text has no words and the fingerprint zero,
like any document whose bits have no majority; it is linked like any other.
Repeated rows get equal results. A group's id is the smallest known ``doc_id``.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.components import components
from logweave.session import checkpointed

#: Reference fingerprints: hashes of the numbers 0 to 15.
PIVOTS = [xxhash.xxh64_intdigest(bytes([i])) for i in range(16)]

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text's lower-cased word shingles, as an unsigned number.

    Only A-Z are lower-cased, and words end at ASCII white space. A text of
    fewer words is one shingle; one without words gives zero.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32).tolist()
    size = min(shingle_words, len(words))
    starts, ends = [0, *(g + 1 for g in gaps)], [*gaps, len(line)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, ends[size - 1 :])], np.uint64)
    by_byte = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(by_byte.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF_BYTE
    return int(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint``, the SimHash of ``text`` as a signed long."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        prints = [fingerprint(t.as_py(), shingle_words) for t in texts]
        return pa.array(np.array(prints, np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", simhash("text"))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _packed(distances: list[Column], bits: int) -> Column:
    return reduce(lambda a, b: a.bitwiseOR(b), (F.shiftleft(d.cast("long"), bits * i) for i, d in enumerate(distances)))


def near_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct ``fingerprint`` values within ``max_bits`` bits of each other."""
    segments = max_bits + 3
    edges = [64 * i // segments for i in range(segments + 1)]
    masks = [_signed((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]
    value = F.col("fingerprint")
    # A segment has at most 15 bits and 16 pivots: its distances fill one long.
    by_segment = [
        _packed([F.bit_count(value.bitwiseXOR(F.lit(_signed(p))).bitwiseAND(F.lit(m))) for p in PIVOTS], 4).alias(f"s{i}")
        for i, m in enumerate(masks)
    ]
    whole = _packed([F.bit_count(value.bitwiseXOR(F.lit(_signed(p)))) for p in PIVOTS[:8]], 8).alias("whole")
    table = prints.select(value.alias("value"), whole, *by_segment)
    keys = [F.xxhash64(F.lit(n), *(F.col(f"s{i}") for i in of)) for n, of in enumerate(combinations(range(segments), 3))]
    listed = table.select(F.explode(F.array(*keys)).alias("key"), "value", "whole")

    def near(x: str, y: str) -> Column:
        coordinate = lambda side, i: F.shiftright(F.col(f"{side}whole"), 8 * i).bitwiseAND(F.lit(255))
        close = [F.abs(coordinate(x, i) - coordinate(y, i)) <= max_bits for i in range(8)]
        return reduce(lambda a, b: a & b, close) & (
            F.bit_count(F.col(f"{x}value").bitwiseXOR(F.col(f"{y}value"))) <= max_bits
        )

    least = listed.groupBy("key").agg(
        F.min(F.struct("value", "whole")).alias("first"), F.count("*").alias("n")
    ).where("n > 1").select("key", F.col("first.value").alias("fvalue"), F.col("first.whole").alias("fwhole"))
    # Spark takes the lists to be no larger than the fingerprints they were exploded from, and would broadcast them.
    listed = checkpointed(
        listed.join(least.hint("merge"), "key").select("key", "value", "whole", "fvalue", near("", "f").alias("by_first"))
    )
    # Members near the first one are linked through it; only pairs with another member remain.
    through_first = listed.where("by_first and value != fvalue").select(F.col("value").alias("a"), F.col("fvalue").alias("b"))
    x = listed.where("not by_first").select("key", F.col("value").alias("xvalue"), F.col("whole").alias("xwhole"))
    y = listed.select("key", F.col("value").alias("yvalue"), F.col("whole").alias("ywhole"), "by_first")
    others = x.join(y.hint("merge"), (x["key"] == y["key"]) & (F.col("by_first") | (F.col("yvalue") < F.col("xvalue"))) & near("x", "y"))
    return through_first.union(others.select("xvalue", "yvalue")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (smallest linked ``doc_id``)."""
    prints = checkpointed(with_fingerprint(docs.select("doc_id", "text"), shingle_words).drop("text"))
    by_print = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(near_fingerprints(by_print, max_bits))
    rooted = by_print.join(roots.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(groups.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(members.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each group: the one that gives the group its id.

    Rows that repeat a ``doc_id`` count as one document. Rows without a
    ``doc_id`` cannot be told apart, and stay.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    stay = groups.where("doc_id = component_id").select("doc_id").distinct()
    known = docs.join(stay, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return known.select(docs.columns).unionByName(docs.where("doc_id is null"))
