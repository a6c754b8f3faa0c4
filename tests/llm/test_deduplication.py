"""Near duplicates, repeated strings and repeated sentences against plain versions over all pairs or strings."""

import hashlib
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from logweave.llm import components, sentence_spans, simhash, suffix_dedup
from tests.llm.conftest import prose


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_all_pairs(docs):
    texts = {r.doc_id: r.text for r in docs.where("doc_id is not null").collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    found = simhash.near_duplicates(docs.where("doc_id is not null")).collect()
    assert len(found) == len(texts) + 1
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_no_link_between_close_fingerprints_is_missed(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(150)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), n)) for v in values for n in (1, 3, 4)]
    # Around one fingerprint, many that are close to it and to each other.
    values += [values[0] ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(a)]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    links = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    found = {(r.node, r.root) for r in components.components(links).collect()}
    group = {v: v for v in values}
    near = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    for _ in range(8):
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    linked = {x for pair in near for x in pair}
    assert found == {(v, group[v]) for v in linked}


def test_tables_that_grow_with_the_documents_are_not_broadcast(docs, monkeypatch):
    plans = []

    def noted(df, checkpointed=simhash.checkpointed):
        result = checkpointed(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return result

    monkeypatch.setattr(simhash, "checkpointed", noted)
    monkeypatch.setattr(components, "checkpointed", noted)
    groups = simhash.near_duplicates(docs)
    groups.collect()
    plans.append(groups._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 160)] + [(100, 100), (101, 100)]
    found = {r.node: r.root for r in components.components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 160)}}


def test_one_document_of_each_group_stays(docs):
    kept = simhash.without_near_duplicates(docs)
    ids = sorted(r.doc_id for r in kept.where("doc_id is not null").collect())
    assert kept.columns == docs.columns and len(ids) == len(set(ids))
    assert 1 in ids and not {2, 3} & set(ids) and kept.where("doc_id is null").count() == 1


def strings_removed(texts, length):
    first = {}
    for i, t in sorted(texts.items()):
        for k in range(len(t) - length + 1):
            first.setdefault(t[k : k + length], i)
    result = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if first[t[k : k + length]] < i:
                gone[k : k + length] = b"\1" * length
        kept = bytes(c for c, g in zip(t, gone) if not g)
        result[i] = (len(t), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(kept).hexdigest())
    return result


def test_repeated_strings_equal_a_search_over_all(docs, monkeypatch):
    known = docs.where("doc_id is not null and doc_id != 11")
    texts = {r.doc_id: (r.text or "").encode() for r in known.collect()}
    expected = strings_removed(texts, 50)
    for many in (20_000, 1):  # sorted together, and grouped one by one
        monkeypatch.setattr(suffix_dedup, "_MANY", many)
        found = suffix_dedup.repeat_report(known)
        assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected


def test_texts_of_one_id_are_not_compared_with_each_other(spark):
    a, b, c = (prose(seed, 30) for seed in (21, 22, 23))
    rows = [(1, a), (1, a + b), (1, a), (2, b + c), (2, c), (3, c + a), (3, None), (4, a + b), (4, a + b), (5, "short")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id, r.n_bytes, r.n_removed) for r in suffix_dedup.repeat_report(frame).collect())
    size = lambda *texts: len("".join(texts))
    assert found == sorted([
        (1, size(a), 0), (1, size(a, b), 0), (1, size(a), 0), (2, size(b, c), size(b)), (2, size(c), 0),
        (3, size(c, a), size(c, a)), (3, 0, 0), (4, size(a, b), size(a, b)), (4, size(a, b), size(a, b)), (5, 5, 0),
    ])


def test_suffixes_are_in_order():
    rng = np.random.default_rng(1)
    for n in [*range(1, 25), 400]:
        for symbols in (1, 2, 90):
            x = rng.integers(1, symbols + 1, n)
            order = suffix_dedup.suffix_order(x)
            assert list(order) == sorted(range(n), key=lambda i: tuple(x[i:]))


def test_repeated_sentences_are_removed_after_their_first_use(spark):
    texts = {1: "A b. C d. E f. G h.", 2: "X. A b.  C d. E f. Y!", 3: None, 4: "", 5: "Hi.", 6: "Hi.", 7: "A b. C d. E f. I. A b. C d. E f.", 8: "C d. E f."}
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()], "doc_id long, text string, n int, gone string")
    found = {r.doc_id: (r.text, r.n_removed) for r in sentence_spans.without_repeated_spans(frame).collect()}
    assert found == {1: (texts[1], 0), 2: ("X. Y!", 3), 3: (None, 0), 4: ("", 0), 5: ("Hi.", 0), 6: ("", 1), 7: ("I. ", 6), 8: (texts[8], 0)}


def test_a_long_passage_of_few_sentences_is_removed_in_any_context(spark):
    one, two = (" ".join(f"{word}{i}" for i in range(25)) + "." for word in ("stone", "river"))
    texts = {
        1: f"Before. {one} {two} After.", 2: f"Other. {one} {two} Else.", 3: f"{one} {two}", 4: f"No mark {one} {two} End.",
        5: f"{two}", 6: "Short one. Before. Not this.", 7: "Else. Before. Short one.",
    }
    found = {r.doc_id: r.text for r in sentence_spans.without_repeated_spans(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert found == {1: texts[1], 2: "Other. Else.", 3: "", 4: f"No mark {one} End.", 5: "", 6: texts[6], 7: texts[7]}


def test_white_space_around_sentences_does_not_count(spark):
    texts = {1: "A b. C d. E f. Next", 2: "Then.\nA b.\tC d.\n\nE f.\nLast", 3: "E f.\r\n \tA b. C d. E f.\t"}
    found = {r.doc_id: r.text for r in sentence_spans.without_repeated_spans(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert found == {1: texts[1], 2: "Then.\nLast", 3: "E f.\r\n \t"}


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for job in (simhash.near_duplicates, simhash.without_near_duplicates, suffix_dedup.repeat_report, sentence_spans.without_repeated_spans):
        assert job(none).count() == 0


def test_all_rows_come_back(docs):
    n = docs.count()
    for job in (simhash.near_duplicates, suffix_dedup.repeat_report, sentence_spans.without_repeated_spans):
        assert job(docs).count() == n
    assert sentence_spans.without_repeated_spans(docs).where(F.col("spans") == 1).count() == n
