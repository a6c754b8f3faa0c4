"""Repaired conversations against a search over all edits."""

import hashlib
import heapq
import random
import re

from logweave.llm import conversation_repair


def cheapest(messages):
    """Cost, edits and outcome, by trying edits in the order of cost and initials. A message is role, text and fault."""
    waiting, done = [(0, "", 0, ())], set()
    while waiting:
        cost, edits, at, kept = heapq.heappop(waiting)
        initials = "".join(role[:1] or "-" for role, _ in kept)
        if at == len(messages) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edits, kept
        if (at, kept) in done or not re.fullmatch("s?(ua)*u?", initials) or len(kept) > len(messages) + 3:
            continue
        done.add((at, kept))
        options = [("I", 3, at, ((role, ""),)) for role in ("user", "assistant")]
        if at < len(messages):
            role, text, fault = messages[at]
            options.append(("D", 4, at + 1, ()))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                options.append(("K", extra, at + 1, ((role, text),)))
                options += [("R", 3 + extra, at + 1, ((new, text),)) for new in ("user", "assistant")]
        for edit, price, to, new in options:
            heapq.heappush(waiting, (cost + price, edits + edit, to, kept + new))


def test_repairs_equal_a_search_over_all_edits(spark):
    # Made-up messages, many of them faulty.
    rng = random.Random(3)
    roles, texts = ["user", "assistant", "system", "user", "assistant", None, "", "tool"], ["Hi.", "Why?", "Go on! \n", "and", "é", "", " \t", None, "So"]
    rows = [(c, rng.choice([None, 0, 1, 2, 3, 5, 8, 9]), rng.choice(roles), rng.choice(texts)) for c in range(120) for _ in range(c % 8)]
    frame = spark.createDataFrame(rows + rows[:3], "conv_id long, turn long, role string, text string").repartition(4)
    known = spark.createDataFrame([(c, 1) for c in range(-1, 120)] * 2, "conv_id long, turn int")
    found = {r.conv_id: r for r in conversation_repair.repair_report(frame, known).collect()}
    assert set(found) == set(range(-1, 120)) and tuple(found[-1])[1:-1] == (0,) * 6 + ("",)
    digest = lambda role, text: hashlib.md5(f"{role}\0{text}".encode()).digest()
    for c, r in found.items():
        own = [(turn, role or "", text or "") for conv, turn, role, text in rows + rows[:3] if conv == c]
        own.sort(key=lambda m: (m[0] is not None, m[0] or 0, m[1], digest(*m[1:])))
        faults, seen = [], set()
        for _, role, text in own:
            end = text.rstrip(" \t\n\v\f\r")[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
            seen.add((role, text))
        turns = {turn for turn, _, _ in own if turn is not None}
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(own, own[1:])]
        cost, edits, kept = cheapest([(role, text, fault) for (_, role, text), fault in zip(own, faults)])
        assert (r.gaps, r.illegal) == (max(turns) - min(turns) + 1 - len(turns) if turns else 0, sum(p not in ("su", "ua", "au") for p in pairs))
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert (r.cost, r.audit) == (cost, edits)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()


def test_long_conversations_and_other_columns(spark):
    # Made-up turns with an id that is text.
    rows = [("long", t, "user" if t % 3 else "assistant", f"Turn {t}.", 1.0) for t in range(5000)] + [(None, 0, "user", "Hi.", 2.0)]
    frame = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, edit double")
    kept = conversation_repair.repaired_messages(frame).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.edit, r.role, r.text) for r in kept[:2]] == [(None, "K", "user", "Hi."), (None, "I", "assistant", "")]
    assert [r.role for r in kept[2:]] == ["user", "assistant"] * (len(kept) // 2 - 1) and {r.conv_id for r in kept[2:]} == {"long"}
    assert conversation_repair.repaired_messages(frame.limit(0)).count() == 0
    assert conversation_repair.repair_report(frame.limit(0)).count() == 0
