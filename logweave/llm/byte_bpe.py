"""Byte-level BPE encoding and decoding of whole texts.

A text is cut by the vocabulary's split pattern, and each piece is merged on
its own. The merge loop keeps a segment tree over the byte positions of a
piece. A leaf holds the rank of the pair that starts there, so the root is the
leftmost pair of lowest rank; a merge changes three leaves and so costs a
logarithmic number of steps, and a piece of any length takes O(n log n).

Pieces repeat often, so every Python worker remembers the pieces it has merged,
up to ``_CACHED_PIECES`` of them; the bound limits memory, not what is encoded.

Defined results: a null text encodes like an empty one, to no ids; null ids
decode to no bytes. An id outside the vocabulary raises an error.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How texts are split before merging, as published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_CACHED_PIECES = 700_000
_POSITION_BITS = 40
_POSITION = (1 << _POSITION_BITS) - 1
_NO_PAIR = 1 << 62


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines.splitlines() if line)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one piece: merge the leftmost pair of lowest rank until none is left."""
    whole = ranks.get(piece)
    if whole is not None:
        return (whole,)
    n = len(piece)
    rank = ranks.get
    # Leaf n + i holds the rank of the pair that starts at byte i, with i in the low bits.
    tree = [_NO_PAIR] * (2 * n)
    for i in range(n - 1):
        if (r := rank(piece[i : i + 2])) is not None:
            tree[n + i] = r << _POSITION_BITS | i
    for i in range(n - 1, 0, -1):
        left, right = tree[2 * i], tree[2 * i + 1]
        tree[i] = left if left < right else right
    end = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    while (best := tree[1]) != _NO_PAIR:
        at = best & _POSITION
        gone = end[at]
        until = end[at] = end[gone]
        tree[n + gone] = _NO_PAIR
        end[gone] = 0
        r = None
        if until < n:
            before[until] = at
            r = rank(piece[at : end[until]])
        tree[n + at] = _NO_PAIR if r is None else r << _POSITION_BITS | at
        leads = before[at]
        if leads >= 0:
            r = rank(piece[leads:until])
            tree[n + leads] = _NO_PAIR if r is None else r << _POSITION_BITS | leads
            changed = (n + leads, n + at, n + gone)
        else:
            changed = (n + at, n + gone)
        for i in changed:
            while i > 1:
                value, other = tree[i], tree[i ^ 1]
                i >>= 1
                if other < value:
                    value = other
                if tree[i] == value:
                    break
                tree[i] = value
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return tuple(ids)


class _Pieces(dict):
    """Ids by piece; a missing piece is merged, and remembered while there is room."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = merge_piece(piece.encode("utf-8"), self.ranks)
        if len(piece) <= 64:
            if len(self) >= _CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def _encoder(rank_lines: bytes) -> tuple[_Pieces, regex.Pattern]:
    return _Pieces(parse_ranks(rank_lines)), regex.compile(SPLIT_PATTERN)


@lru_cache(maxsize=2)
def _token_bytes(rank_lines: bytes) -> pa.Array:
    by_id = {i: token for token, i in parse_ranks(rank_lines).items()}
    return pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.large_binary())


def _rank_lines(spark: SparkSession, ranks_path: str):
    """The rank file (about a megabyte, whatever the corpus), sent once to every executor."""
    with open(ranks_path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encoder(spark: SparkSession, ranks_path: str):
    """A column function: text to token ids (``array<int>``)."""
    lines = _rank_lines(spark, ranks_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        pieces, pattern = _encoder(lines.value)
        found, ends = [], [0]
        for text in texts:
            ids = np.fromiter(chain.from_iterable(map(pieces.__getitem__, pattern.findall(text.as_py() or ""))), np.int32)
            found.append(ids)
            ends.append(ends[-1] + len(ids))
        values = np.concatenate(found) if found else np.empty(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

    return encode


def decoder(spark: SparkSession, ranks_path: str):
    """A column function: token ids to the bytes they stand for."""
    lines = _rank_lines(spark, ranks_path)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        taken = _token_bytes(lines.value).take(ids.flatten())
        if taken.null_count:
            raise ValueError("an id is not in the vocabulary")
        # The bytes of all tokens lie one after another: a text is a slice of them.
        ends = np.frombuffer(taken.buffers()[1], np.int64, len(taken) + 1, taken.offset * 8)
        data = memoryview(taken.buffers()[2] or b"")
        upto = np.cumsum([0, *(len(x) if x.is_valid else 0 for x in ids)])
        cuts = ends[upto].tolist()
        return pa.array([bytes(data[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())

    return decode


def encode_texts(docs: DataFrame, ranks_path: str, text: str | Column = "text", name: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of a text column as ``name``."""
    # Marked as nondeterministic, the encoder runs once, however often its result is used.
    return docs.withColumn(name, encoder(docs.sparkSession, ranks_path).asNondeterministic()(text))


def decode_ids(docs: DataFrame, ranks_path: str, ids: str | Column = "token_ids", name: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that an id column stands for as ``name``."""
    return docs.withColumn(name, decoder(docs.sparkSession, ranks_path)(ids))


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its ids and of the bytes they decode to.

    The ids are hashed as decimal numbers joined by single spaces.
    """
    encoded = encode_texts(docs.select("doc_id", "text"), ranks_path).drop("text")
    return decode_ids(encoded, ranks_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
