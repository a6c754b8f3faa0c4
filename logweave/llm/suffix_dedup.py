"""Exact substring deduplication with difference-cover suffix sorting.

Every byte is removed that lies in a string of ``length`` bytes which also
starts in a document with a smaller id. Strings are compared by sorting
suffixes with a difference cover: suffixes that start at two of every three
places are named by their first three symbols and sorted by recursion on the
names, the others are merged in, and equal prefixes then lie next to each other.

The sort is spread over the cluster by content. Each string of ``length`` bytes
has a key, the least hash of the short strings in it, and neighbouring strings
mostly share theirs: such a stretch is kept together. Equal strings have equal
keys, so each key is sorted on its own. Before that, copies of whole texts are
set aside, keys found in one text only are discarded, and equal stretches become one. The strings of keys
that are very common are grouped one by one instead.

Texts are compared as UTF-8, and matches never cross documents. Defined results:
null texts are empty; rows of one ``doc_id`` are not compared with each other,
and get the same result if they are equal; rows without an id stay whole and are not compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import materialize, temporary_tables

#: Bytes that must repeat.
LENGTH = 50

_HASHED = 16  # bytes in each short string, a multiple of 8
_CHUNK = 1_000_000  # bytes sorted together, unless a single key has more
_MANY = 2_000_000  # bytes of a key's stretches beyond which its strings are grouped one by one

Keep = Callable[[DataFrame, str], DataFrame]


def stretches(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """First places of the stretches of a text whose strings share a key, ended by the last place plus one; the keys."""
    n = len(data) - length + 1
    if n < 1:
        return np.zeros(1, np.int64), np.zeros(0, np.int64)
    words = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    least = np.zeros(len(data) - _HASHED + 1, np.uint64)
    for at in range(0, _HASHED, 8):
        least = (least ^ words[at : at + len(least)]) * np.uint64(0x9E3779B97F4A7C15)
        least ^= least >> np.uint64(32)
    covered, wanted = 1, length - _HASHED + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1, [n]])
    return starts, least[starts[:-1]].view(np.int64)


def _names(values: np.ndarray) -> np.ndarray:
    """The rank of each value among the distinct ones."""
    if not len(values) or (most := int(values.max())) > 4 * len(values):
        return np.unique(values, return_inverse=True)[1]
    # With few possible values, a table is faster than sorting.
    used = np.zeros(most + 1, np.int64)
    used[values] = 1
    return (np.cumsum(used) - 1)[values]


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The suffix array of a sequence of positive numbers: its places, ordered by what follows from there."""
    n = len(symbols)
    s = np.concatenate([_names(symbols) + 1, np.zeros(5, np.int64)])
    base = int(s.max()) + 1
    pairs = s[:-1] * base + s[1:]
    if base > 2_000_000:  # else the products below would not fit
        pairs = _names(pairs)
    places = np.arange(n + 1)
    # One place past the end keeps the two halves of the names apart.
    sample = np.concatenate([places[places % 3 == 1], places[places % 3 == 2]])
    names = _names(pairs[sample] * base + s[sample + 2])
    if len(sample) and names.max() + 1 < len(sample):
        order = suffix_order(names + 1)
        names[order] = np.arange(len(sample))
    # By now every name is used once, so it says where its suffix goes.
    rank = np.zeros(n + 5, np.int64)
    rank[sample] = names + 1
    sampled = np.empty_like(sample)
    sampled[names] = sample
    sampled = sampled[sampled < n]
    top = int(rank.max()) + 1
    by_one = lambda at: s[at] * top + rank[at + 1]
    by_two = lambda at: pairs[at] * top + rank[at + 2]
    rest = places[:n:3]
    rest = rest[np.argsort(by_one(rest))]
    ones, twos = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    before = np.searchsorted(by_one(ones), by_one(rest)) + np.searchsorted(by_two(twos), by_two(rest))
    merged = np.empty(n, np.int64)
    own = before + np.arange(len(rest))
    merged[own] = rest
    others = np.ones(n, bool)
    others[own] = False
    merged[others] = sampled
    return merged


def earlier_strings(pieces: list[bytes], owners: np.ndarray, length: int = LENGTH) -> list[np.ndarray]:
    """For each piece, which of its strings of ``length`` bytes also occur in a piece of a smaller owner."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    room = np.repeat(ends, sizes) - np.arange(len(data)) >= length
    owner = np.repeat(owners, sizes)
    order = suffix_order(data.astype(np.int64) + 1)
    order = order[room[order]]
    strings = np.lib.stride_tricks.sliding_window_view(data, length)
    new = np.ones(len(order), bool)
    for k in range(1, len(order), _CHUNK):
        some = slice(k, k + _CHUNK)
        new[some] = (strings[order[some]] != strings[order[k - 1 : k - 1 + len(order[some])]]).any(1)
    heads = np.flatnonzero(new)
    first = np.repeat(np.minimum.reduceat(owner[order], heads), np.diff([*heads, len(order)]))
    found = np.zeros(len(data), bool)
    found[order] = first < owner[order]
    return [found[end - size : end - length + 1] for end, size in zip(ends, sizes)]


def _ranges(found: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], found, [0]]))).tolist()
    return [{"from": a, "to": b} for a, b in zip(edges[::2], edges[1::2])]


_RANGES = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))


def _sorted_keys(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Sorts chunks of whole keys from batches in key order."""

    def results(table: pa.Table) -> pa.RecordBatch:
        keys = table["key"].to_numpy()
        same = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
        # The only stretch of its key has nothing to be compared with.
        compared = np.flatnonzero(same[1:] | same[:-1])
        earlier: list[list[dict]] = [[]] * len(keys)
        if len(compared):
            some = table.take(compared)
            found = earlier_strings(some["piece"].to_pylist(), some["owner"].to_numpy(), length)
            for i, strings in zip(compared.tolist(), found):
                earlier[i] = _ranges(strings) if strings.any() else []
        columns = [table[c].combine_chunks() for c in ("key", "id", "owner")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(earlier, _RANGES)], ["key", "id", "owner", "earlier"])

    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size < _CHUNK:
            continue
        table = pa.Table.from_batches(waiting)
        keys = table["key"].to_numpy()
        # The last key may go on in the next batch.
        whole = int(np.searchsorted(keys, keys[-1]))
        bytes_upto = np.cumsum([len(p) for p in table["piece"].to_pylist()])
        at = 0
        while at < whole:
            until = int(np.searchsorted(bytes_upto, (bytes_upto[at - 1] if at else 0) + _CHUNK, side="right"))
            until = whole if until >= whole else max(int(np.searchsorted(keys, keys[until])), int(np.searchsorted(keys, keys[at], side="right")))
            yield results(table.slice(at, until - at))
            at = until
        waiting = table.slice(whole).to_batches()
        size = sum(b.nbytes for b in waiting)
    if table := [b for b in waiting if b.num_rows]:
        yield results(pa.Table.from_batches(table))


def _identified(docs: DataFrame) -> DataFrame:
    """``docs`` with ``content``, a hash of the text that tells texts of one ``doc_id`` apart."""
    return docs.select("doc_id", F.xxhash64("text").alias("content"), "text")


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``content`` and ``places``: ranges of places whose strings also start in a document with a smaller id."""
    spark = docs.sparkSession
    # Each block deletes its tables as soon as the next step has what it needs of them.
    with temporary_tables(spark) as keep:
        with temporary_tables(spark) as keep_distinct:
            with temporary_tables(spark) as keep_stretches:
                found, copies = _shared_stretches(docs, length, keep_stretches, keep)
                found = keep_stretches(found, "stretches")
                first = found.groupBy("key", "id").agg(F.min("doc_id").alias("owner"), F.first("piece").alias("piece"))
                distinct = keep_distinct(first, "distinct-stretches")
                places = keep(found.select("doc_id", "content", "key", "id", "start", F.octet_length("piece").alias("size")), "places")
            earlier = keep(_earlier_ranges(distinct, length, keep_distinct), "earlier-strings")
        # Beyond the first document that holds a stretch, all of it is a repetition.
        whole = F.array(F.struct(F.lit(0).alias("from"), (F.col("size") - length + 1).alias("to")))
        repeated = F.explode(F.when(F.col("doc_id") > F.col("owner"), whole).otherwise(F.col("earlier"))).alias("r")
        place = F.struct((F.col("start") + F.col("r.from")).alias("from"), (F.col("start") + F.col("r.to")).alias("to")).alias("place")
        moved = places.join(earlier, ["key", "id"]).select("doc_id", "content", "start", repeated).select("doc_id", "content", place)
        gathered = moved.groupBy("doc_id", "content").agg(F.collect_set("place").alias("places"))
        return materialize(gathered.union(copies.select("doc_id", "content", whole)), "repeated-places")


def _shared_stretches(docs: DataFrame, length: int, keep: Keep, keep_copies: Keep) -> tuple[DataFrame, DataFrame]:
    """The stretches of each distinct text whose ``key`` occurs in another one too, and the documents that only copy a text.

    Equal ``piece``s have one ``id``. A text belongs to the first document that holds it; whatever a copy
    shares with other documents, that one shares too.
    """

    @F.arrow_udf("array<long>")
    def keys_of(texts: pa.Array) -> pa.Array:
        found = [np.unique(stretches((t.as_py() or "").encode(), length)[1]) for t in texts]
        ends = np.cumsum([0, *(len(x) for x in found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*found, np.zeros(0, np.int64)])))

    @F.arrow_udf("array<struct<key:long,start:int,piece:binary>>")
    def pieces_of(texts: pa.Array, shared: pa.Array) -> pa.Array:
        keys, starts, pieces, ends = [], [], [], [0]
        for text, wanted in zip(texts, shared):
            data = (text.as_py() or "").encode()
            at, key = stretches(data, length)
            chosen = np.flatnonzero(np.isin(key, wanted.values.to_numpy()))
            keys.append(key[chosen])
            starts.append(at[chosen])
            pieces += [data[i:j] for i, j in zip(at[chosen].tolist(), (at[chosen + 1] + length - 1).tolist())]
            ends.append(len(pieces))
        flat = lambda parts, kind: pa.array(np.concatenate([*parts, np.zeros(0, np.int64)]).astype(kind))
        values = [flat(keys, np.int64), flat(starts, np.int32), pa.array(pieces, pa.binary())]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(values, ["key", "start", "piece"]))

    with temporary_tables(docs.sparkSession) as keep_keys:
        # With the second hash, which is seeded by the first, texts are told apart by 128 bits.
        long_enough = docs.where(F.octet_length("text") >= length)
        identity = ["content", F.xxhash64("text", "text").alias("more"), F.octet_length("text").alias("size")]
        known = keep_keys(long_enough.select("doc_id", *identity, keys_of("text").alias("keys")), "keys")
        texts = keep_keys(known.groupBy("content", "more").agg(F.min("doc_id").alias("first"), F.first("keys").alias("keys")), "texts")
        owned = known.drop("keys").join(texts.drop("keys"), ["content", "more"])
        copies = keep_copies(owned.where("doc_id > first").select("doc_id", "content", "size").distinct(), "copies")
        keyed = texts.select(F.col("first").alias("doc_id"), "content", F.explode("keys").alias("key"))
        # Written, these keys meet the documents in a join that Spark can split where a key is common.
        shared = keep_keys(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "shared-keys")
        wanted = keep(keyed.join(shared, "key").groupBy("doc_id", "content").agg(F.collect_set("key").alias("shared")), "wanted-keys")
    cut = docs.join(wanted, ["doc_id", "content"]).select("doc_id", "content", F.explode(pieces_of("text", "shared")).alias("p"))
    return cut.select("doc_id", "content", "p.*", F.xxhash64("p.piece").alias("id")), copies


def _earlier_ranges(distinct: DataFrame, length: int, keep: Keep) -> DataFrame:
    """Per distinct stretch: the ranges in it whose strings also occur in a stretch of a smaller ``owner``."""
    # Written, so that Spark knows their number and broadcasts them if they are few.
    many = keep(distinct.groupBy("key").agg(F.sum(F.octet_length("piece")).alias("n")).where(F.col("n") > _MANY).select("key"), "common-keys")
    few = distinct.join(many, "key", "left_anti").select("key", "id", "owner", "piece").repartition("key").sortWithinPartitions("key")
    result = "key long, id long, owner long, earlier array<struct<from:int,to:int>>"
    by_sort = few.mapInArrow(lambda batches: _sorted_keys(batches, length), result)

    at = F.explode(F.sequence(F.lit(0), F.octet_length("piece") - length)).alias("at")
    strings = distinct.join(many, "key").select("key", "id", "owner", "piece", at)
    strings = strings.select("key", "id", "owner", "at", F.substring("piece", F.col("at") + 1, F.lit(length)).alias("string"))
    first = strings.groupBy("string").agg(F.min("owner").alias("first"))
    one = F.when(F.col("first") < F.col("owner"), F.struct(F.col("at").alias("from"), (F.col("at") + 1).alias("to")))
    by_string = strings.join(first, "string").groupBy("key", "id", "owner").agg(F.collect_list(one).alias("earlier"))
    return by_sort.union(by_string)


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, the ``kept`` bytes, and the number of ``n_removed`` bytes and ``n_spans`` runs."""

    @F.arrow_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        kept, removed, spans = [], [], []
        for text, ranges in zip(texts, places):
            data = (text.as_py() or "").encode()
            change = np.zeros(len(data) + 1, np.int32)
            for r in ranges.as_py() or ():
                change[r["from"]] += 1
                change[r["to"] + length - 1] -= 1
            gone = np.cumsum(change[:-1]) > 0
            kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int((np.diff(np.concatenate([[0], gone.astype(np.int8)])) == 1).sum()))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], ["kept", "n_removed", "n_spans"])

    texts = _identified(docs)
    marked = texts.join(repeated_ranges(texts.where("doc_id is not null"), length), ["doc_id", "content"], "left")
    return marked.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), cut("text", "places").alias("made")).select(
        "doc_id", "n_bytes", "made.*"
    )


def repeat_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and the SHA-256 of what is kept."""
    return without_repeats(docs, length).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
