"""Secret scans: credentials by pattern, and random-looking strings by entropy.

Three patterns find credentials whatever their entropy: ``assign`` (a value
assigned to a name like ``password``), ``access`` (access key ids) and ``hex``
(long lower-case hexadecimal runs). Beside them, every run of 20 or more
characters that keys are written in is a candidate. A window of 20 characters
slides over it, and its Shannon entropy is kept up to date from the counts of
the character that leaves and the one that enters. A candidate is a secret
(kind ``entropy``) if some window passes the threshold of its character class
and no allow-listed shape explains it.

Spans are in characters, with the end excluded. Null texts are read as empty,
and have no spans. Everything runs as built-in column functions; texts without
a candidate are only searched, and long ones take time in proportion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.labelled import unused_name

_KEY = r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
_VALUE = r"[A-Za-z0-9+/_.=-]"

#: Kind, pattern, and pattern that the whole match must also fit.
PATTERNS = [
    ("assign", f"(?i:{_KEY}{_VALUE}+)", f"(?i)^{_KEY}{_VALUE}{{12,}}$"),
    ("access", r"AKIA[A-Z0-9]+", r"^.{18,}$"),
    ("hex", r"[0-9a-f]{16,}", ""),
]

WINDOW = 20
_CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

#: Least entropy in bits per character of a window, by character class.
THRESHOLDS = [(r"^[0-9a-fA-F]+$", 3.0), (r"", 3.7)]

#: Candidates of these shapes are no secrets: words and names without digits, numbers and dates,
#: paths, UUIDs, and placeholders. A path may end in a longer name if that consists of plain words and numbers;
#: otherwise it could be a token, as in the address of a web hook. Repeated groups are possessive: then the regex engine
#: loops over them, while it would call itself for each repetition that it may have to give back.
ALLOWED = [
    r"^[A-Za-z_=/+-]*$",
    r"^[0-9_=/+-]*$",
    r"^/?([a-z0-9_-]{1,15}/)++([a-z0-9_-]{0,15}|([a-z]{1,15}|[0-9]{1,8})([_-]+([a-z]{1,15}|[0-9]{1,8}))*+)$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)(example|placeholder|changeme|x{6})",
]


def _located(text: Column, kind: str, pattern: str) -> Column:
    """All leftmost, non-overlapping matches: an array of ``start``, ``end``, ``kind`` and ``match``."""
    # Each piece is a match and what precedes it; \G keeps the search from trying other beginnings.
    pieces = rf"(?s)\G(.*?)({pattern})"
    gaps = F.transform(F.regexp_extract_all(text, F.lit(pieces), F.lit(1)), F.char_length)
    found = F.zip_with(gaps, F.regexp_extract_all(text, F.lit(pieces), F.lit(2)), lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    spans = F.array().cast("array<struct<start:int,end:int,kind:string,match:string>>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.char_length(x["match"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), x["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    located = F.aggregate(found, F.struct(F.lit(0).alias("at"), spans.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), located).otherwise(spans)


def _fitting(spans: Column, pattern: str) -> Column:
    return F.filter(spans, lambda x: x["match"].rlike(pattern))


def _pieces(text: Column) -> Column:
    """Overlapping pieces of up to 200 characters, such that every window of ``WINDOW`` lies in one.

    Characters are found by counting from the start, so windows slide over short pieces only.
    """
    pattern = rf"(?s)(?=(.{{{WINDOW},200}})).{{1,{201 - WINDOW}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(1))


def window_entropy(text: Column) -> Column:
    """Largest Shannon entropy of any window of ``WINDOW`` characters, in bits per character; null for shorter texts."""
    return F.array_max(F.transform(_pieces(text), _piece_entropy))


def _piece_entropy(text: Column) -> Column:
    log = lambda n: F.when(n > 0, n * F.log2(n)).otherwise(0.0)
    char = lambda at: F.substring(text, at, F.lit(1))
    count = lambda at, c: F.lit(WINDOW) - F.char_length(F.replace(F.substring(text, at, F.lit(WINDOW)), c, F.lit("")))
    # sum of n * log2(n) over the counts n of the first window's characters
    first = F.aggregate(
        F.array_distinct(F.split(F.substring(text, 1, WINDOW), "")), F.lit(0.0), lambda s, c: s + F.when(c == "", 0.0).otherwise(log(count(F.lit(1), c)))
    )

    def slide(state: Column, at: Column) -> Column:
        # The window moves from ``at`` to ``at + 1``: one character leaves, one enters.
        leaves, enters = char(at), char(at + WINDOW)
        out, come = count(at, leaves), count(at + 1, enters)
        total = state["sum"] + F.when(leaves == enters, 0.0).otherwise(log(out - 1) - log(out) + log(come) - log(come - 1))
        return F.struct(total.alias("sum"), F.least(state["least"], total).alias("least"))

    moves = F.when(F.char_length(text) > WINDOW, F.sequence(F.lit(1), F.char_length(text) - WINDOW)).otherwise(F.array().cast("array<int>"))
    least = F.aggregate(moves, F.struct(first.alias("sum"), first.alias("least")), slide, lambda s: s["least"])
    return F.log2(F.lit(float(WINDOW))) - least / WINDOW


def _random_looking(text: Column) -> Column:
    allowed = F.lit(False)
    for shape in ALLOWED:
        allowed = allowed | text.rlike(shape)
    threshold = F.coalesce(*(F.when(text.rlike(shape), bits) for shape, bits in THRESHOLDS))
    return F.when(allowed, False).otherwise(F.exists(_pieces(text), lambda piece: _piece_entropy(piece) >= threshold))


def secret_spans(text: Column) -> tuple[Column, Column]:
    """Spans of the patterns, and of random-looking strings: arrays of ``start``, ``end``, ``kind`` and ``match``."""
    text = F.coalesce(text, F.lit(""))
    base = []
    for kind, pattern, whole in PATTERNS:
        found = _located(text, kind, pattern)
        base.append(_fitting(found, whole) if whole else found)
    random = F.filter(_located(text, "entropy", _CANDIDATE), lambda x: _random_looking(x["match"]))
    rank = lambda kind: F.coalesce(*(F.when(kind == k, i) for i, (k, _, _) in enumerate(PATTERNS)))
    by_start = lambda x, y: F.when(x["start"] != y["start"], x["start"] - y["start"]).otherwise(rank(x["kind"]) - rank(y["kind"]))
    return F.array_sort(F.concat(*base), by_start), random


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: matches of each pattern, the digest of their spans, and all spans as text."""
    base, random = secret_spans(F.col("text"))
    found = docs.select("doc_id", base.alias("base_spans"), random.alias("entropy_spans"))
    of = lambda kind: F.size(F.filter("base_spans", lambda x: x["kind"] == kind)).cast("long")
    order = lambda x, y: F.when(x["start"] != y["start"], x["start"] - y["start"]).otherwise(
        F.when(x["kind"] == "entropy", 1).when(y["kind"] == "entropy", -1).otherwise(0)
    )
    return found.select(
        "doc_id",
        *(of(kind).alias(f"n_{kind}") for kind, _, _ in PATTERNS),
        F.sha2(spans_text(F.col("base_spans")), 256).alias("base_sha256"),
        spans_text(F.array_sort(F.concat("base_spans", "entropy_spans"), order)).alias("spans"),
    )


def without_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every span that holds a secret replaced by ``mask``, and ``n_chars`` brought up to date."""
    text = F.coalesce("text", F.lit(""))
    spans = unused_name(docs, "spans")
    found = docs.withColumn(spans, F.array_sort(F.concat(*secret_spans(F.col("text")))))

    def cut(state: Column, x: Column) -> Column:
        # Overlapping spans give one mask.
        gap = F.substring(text, state["at"] + 1, x["start"] - state["at"])
        new = F.when(x["start"] >= state["at"], F.concat(state["kept"], gap, F.lit(mask))).otherwise(state["kept"])
        return F.struct(F.greatest(x["end"], state["at"]).alias("at"), new.alias("kept"))

    masked = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("kept")), cut, lambda s: F.concat(s["kept"], F.substr(text, s["at"] + 1)))
    changed = found.withColumn("text", F.when(F.size(spans) > 0, masked).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.size(spans) > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return changed.drop(spans)
