"""Packing of tokenized documents into sequences of a fixed size.

A document is its token ids and an end mark. One that is too long for a sequence
is cut, so that all its pieces but the first fill a sequence each. Pieces are
then packed online by best fit with bounded space: a bitset has one bit for each
amount of free space that some open sequence has, so that one shift finds the
fullest sequence that a piece fits in. At most ``OPEN`` sequences are open; when
another is needed, the fullest closes.

Only lengths matter for this. Pieces are dealt out at random into groups of
about ``GROUP``, which tasks pack one after another, longest pieces first. The
number of groups grows with the corpus and their size does not; the sequences
left open at the end of a group cost less than one in a thousand.

Defined results: a null text is empty, and so consists of its end mark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from logweave.llm.byte_bpe import SPLIT_PATTERN, parse_ranks
from logweave.llm.labelled import unused_name
from logweave.session import materialize

SIZE, END = 2048, 0
OPEN, GROUP = 16_384, 16_384

#: The string that the vocabulary reads as one token, wherever it stands in a text.
SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(maxsize=1)
def _encoding(rank_lines: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(rank_lines), special_tokens=SPECIAL)


def token_pieces(docs: DataFrame, ranks_path: str, size: int = SIZE) -> DataFrame:
    """Pieces of at most ``size`` tokens: ``doc_id``, ``piece`` from 0, ``start`` and ``length`` in tokens, and ``ids``.

    ``ids`` holds the token ids as little-endian 32-bit numbers.
    """
    with open(ranks_path, "rb") as f:
        lines = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<struct<start:long,ids:binary>>")
    def encode(texts: pa.Array) -> pa.Array:
        encoding = _encoding(lines.value)
        starts, pieces, ends = [], [], [0]
        for text in texts:
            ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), END).astype("<u4").tobytes()
            cuts = [0, *range(len(ids) % (4 * size) or 4 * size, len(ids) + 1, 4 * size)]
            starts += [cut // 4 for cut in cuts[:-1]]
            pieces += [ids[a:b] for a, b in zip(cuts, cuts[1:])]
            ends.append(len(pieces))
        made = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(pieces, pa.binary())], ["start", "ids"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), made)

    cut = docs.select("doc_id", F.posexplode(encode("text")).alias("piece", "made"))
    length = (F.octet_length("made.ids") / 4).cast("long").alias("length")
    return cut.select("doc_id", "piece", "made.start", length, "made.ids")


class OpenSequences:
    """Best fit with bounded space: ``add`` gives the sequence and the place in it for a piece of some length."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.made = self.open = 0
        self.with_free: list[list[int]] = [[] for _ in range(size + 1)]
        self.bits = 0

    def _take(self, free: int) -> int:
        sequences = self.with_free[free]
        taken = sequences.pop()
        if not sequences:
            self.bits ^= 1 << free
        return taken

    def add(self, length: int) -> tuple[int, int]:
        """The fullest open sequence with room for ``length``, or a new one."""
        if fitting := self.bits >> length:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)
                self.open -= 1
            sequence, free = self.made, self.size
            self.made += 1
            self.open += 1
        left = free - length
        if left:
            self.with_free[left].append(sequence)
            self.bits |= 1 << left
        else:
            self.open -= 1
        return sequence, self.size - free


def with_sequences(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """``pieces``, read from a written table, with ``sequence_id`` and ``offset``: where each piece of some ``length`` is packed."""
    groups = 1 + pieces.count() // GROUP
    group = unused_name(pieces, "group")
    dealt = pieces.withColumn(group, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    kinds, kept = to_arrow_schema(schema), pieces.columns

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sequences = None, None
        for batch in batches:
            places = []
            for number, length in zip(batch.column(group).to_pylist(), batch.column("length").to_pylist()):
                if number != current:
                    current, sequences = number, OpenSequences(size, OPEN)
                sequence, offset = sequences.add(length)
                places.append((number << 32 | sequence, offset))
            made = np.array(places, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, made)], schema=kinds)

    return dealt.repartition(group).sortWithinPartitions(group, F.desc("length")).mapInArrow(pack, schema)


def packed_sequences(docs: DataFrame, ranks_path: str, size: int = SIZE) -> DataFrame:
    """The sequences themselves: ``sequence_id``, its ``ids`` as little-endian 32-bit numbers, and the ``doc_ids`` of its pieces."""
    placed = with_sequences(materialize(token_pieces(docs, ranks_path, size), "pieces"), size)
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate("pieces", F.lit(b""), lambda all_ids, piece: F.concat(all_ids, piece["ids"]))
    return placed.groupBy("sequence_id").agg(pieces.alias("pieces")).select("sequence_id", ids.alias("ids"), F.col("pieces.doc_id").alias("doc_ids"))


def packing_report(docs: DataFrame, ranks_path: str, size: int = SIZE) -> DataFrame:
    """Where every piece of every document is packed, with a checksum of its ids in place of them."""
    pieces = token_pieces(docs, ranks_path, size)
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return with_sequences(materialize(checked, "pieces"), size)
