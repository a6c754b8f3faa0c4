"""Packed documents against the published encoder, and the packing itself against plain best fit."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logweave.llm import packing


@pytest.mark.parametrize("group", [packing.GROUP, 5])
def test_pieces_hold_all_tokens_and_fill_sequences_without_gaps(docs, ranks_path, monkeypatch, group):
    monkeypatch.setattr(packing, "GROUP", group)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    odd = odd.withColumn("text", F.when(F.col("doc_id") == 7, "a <|endoftext|>\n b").otherwise(F.col("text")))
    ids = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0] for r in odd.collect()}
    found = packing.packing_report(odd, ranks_path, 64).toPandas().sort_values(["doc_id", "piece"])
    for doc_id, own in found.groupby("doc_id"):
        assert list(own["piece"]) == list(range(len(own))) and own["length"].sum() == len(ids[doc_id])
        assert (own["length"].iloc[1:] == 64).all() and list(own["start"]) == [0, *own["length"].cumsum()][:-1]
        for r in own.itertuples():
            assert r.ids_crc32 == zlib.crc32(np.array(ids[doc_id][r.start : r.start + r.length], "<u4").tobytes())
    assert set(found["doc_id"]) == set(ids)
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert list(own["offset"]) == [0, *own["length"].cumsum()][:-1] and own["length"].sum() <= 64


def test_sequences_hold_their_pieces(docs, ranks_path):
    made = packing.packed_sequences(docs, ranks_path, 512).collect()
    pieces = packing.token_pieces(docs, ranks_path, 512).collect()
    assert sum(len(r.ids) for r in made) == 4 * sum(p.length for p in pieces) and max(len(r.ids) for r in made) == 4 * 512
    whole = [r.ids for r in made]
    assert all(any(bytes(p.ids) in ids for ids in whole) for p in pieces)
    assert packing.packed_sequences(docs.limit(0), ranks_path).count() == 0


def test_best_fit_with_bounded_space():
    rng = random.Random(5)
    lengths = [rng.randint(1, 50) for _ in range(3000)]
    sequences, free = packing.OpenSequences(50, 7), {}
    for length in lengths:
        fitting = [f for f in free.values() if f >= length]
        sequence, offset = sequences.add(length)
        if fitting:
            assert free[sequence] == min(fitting)
        elif len(free) == 7:
            # One of the fullest has been closed.
            still_open = {s for some in sequences.with_free for s in some}
            (closed,) = set(free) - still_open
            assert free[closed] == min(free.values())
            del free[closed]
        assert offset == 50 - free.setdefault(sequence, 50)
        free[sequence] -= length
        if not free[sequence]:
            del free[sequence]
    # Longest first and with room for all, hardly anything is wasted.
    sequences = packing.OpenSequences(50, 3000)
    for length in sorted(lengths, reverse=True):
        sequences.add(length)
    assert sequences.made <= 1.01 * sum(lengths) / 50 + 1
