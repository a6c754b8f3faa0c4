"""Grok parsing: named regex patterns, ordered rules and captures.

A pattern directory defines ``NAME regex`` lines; a regex may refer to other
names as ``%{NAME}`` or ``%{NAME:key}``. A rule is such a regex; matching a
message stores each reference written in the rule as a field named ``key``
(the text after the first ':') or ``NAME``.

Design:

* The dictionary (``pattern_dictionary``) and its transitive closure
  (``pattern_expansion``) are Spark jobs over the pattern table.
* A rule set is a small catalogue. It is collected (with a size check),
  expanded and validated once on the driver, and compiled into literal Java
  regular expressions. Matching then runs as built-in ``rlike`` /
  ``regexp_extract`` inside whole-stage codegen: an ordered ``CASE WHEN``
  chain picks the first matching rule (stopping at the first hit) and only the
  winning rule's captures are extracted. No message row leaves the JVM.

Regex semantics are the JVM's (leftmost-first, greedy, backtracking) with
UNIX_LINES on, so ``.`` excludes only ``\\n`` as in PCRE. References inside
definitions become non-capturing groups; only references written in the rule
itself capture.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.fields import MAP_TYPE, empty_map
from logweave.session import checkpointed

log = logging.getLogger(__name__)

# A reference: %{NAME} or %{NAME:key}; NAME is letters, digits and '_'.
REFERENCE = re.compile(r"%\{([A-Za-z0-9_]+)(?::([^}]*))?\}")
REFERENCE_JAVA = r"%\{([A-Za-z0-9_]+)(?::[^}]*)?\}"

MAX_KEY_BYTES = 1023
MAX_CATALOGUE_ROWS = 100_000

# Applied to every compiled rule: '.' excludes only '\n', as in PCRE.
REGEX_FLAGS = "(?d)"


class GrokPatternError(ValueError):
    """A rule refers to an undefined or cyclic pattern, or does not compile."""


# ---------------------------------------------------------------------------
# Spark jobs over the pattern table


def pattern_dictionary(pattern_lines: DataFrame) -> DataFrame:
    """The effective name -> regex dictionary of a pattern directory.

    Files are read in ``file_name`` order, lines by ``line_no``. Trailing white
    space is removed; empty lines and lines starting with '#' are ignored;
    ``name`` is the first run of non-space characters and ``regex`` the rest
    after the following spaces; a line without a regex is ignored. A later
    definition replaces an earlier one.

    Columns: name, regex, file_name, line_no.
    """
    text = F.regexp_replace(F.col("line"), r"\s+\z", "")
    defs = (
        pattern_lines.select("file_name", "line_no", text.alias("text"))
        .filter((F.col("text") != "") & ~F.startswith(F.col("text"), F.lit("#")))
        .select(
            "file_name",
            "line_no",
            F.regexp_extract("text", r"^(\S+)", 1).alias("name"),
            F.regexp_extract("text", r"(?s)^\S+\s+(.*)", 1).alias("regex"),
        )
        .filter((F.col("regex") != "") & (F.col("name") != ""))
    )
    latest = Window.partitionBy("name").orderBy(F.col("file_name").desc(), F.col("line_no").desc())
    return (
        defs.withColumn("_rank", F.row_number().over(latest))
        .filter(F.col("_rank") == 1)
        .select("name", "regex", "file_name", "line_no")
    )


def load_pattern_directory(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of pattern files into the pattern-line table.

    A missing or empty folder yields an empty table and a logged warning.
    """
    from logweave.sources.tables import SCHEMAS

    try:
        raw = spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name"), "value")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log.warning("pattern directory %s is missing; using an empty dictionary", path)
        return spark.createDataFrame([], SCHEMAS["pattern_lines"])
    if raw.isEmpty():
        log.warning("pattern directory %s is empty; using an empty dictionary", path)
    w = Window.partitionBy("file_name").orderBy(F.monotonically_increasing_id())
    return raw.select("file_name", F.row_number().over(w).cast("int").alias("line_no"), F.col("value").alias("line"))


def _longest_paths(edges: DataFrame) -> DataFrame:
    """``src``, ``dst`` and the ``steps`` of the longest path between them, for graphs without cycles.

    Each round joins the known paths with themselves, so their length doubles.
    With cycles, ``steps`` is the number of names at most, and all pairs are found.
    """
    most = edges.select("src").distinct().count()
    paths, state = checkpointed(edges.withColumn("steps", F.lit(1)).coalesce(1)), None
    while state != (state := tuple(paths.agg(F.count("*"), F.sum("steps")).first())):
        on = paths.select(F.col("src").alias("dst"), F.col("dst").alias("end"), F.col("steps").alias("more"))
        longer = paths.join(F.broadcast(on), "dst").select(
            "src", F.col("end").alias("dst"), F.least(F.col("steps") + F.col("more"), F.lit(most)).alias("steps")
        )
        paths = checkpointed(paths.union(longer).groupBy("src", "dst").agg(F.max("steps").alias("steps")).coalesce(1))
    return paths


def pattern_expansion(pattern_lines: DataFrame) -> DataFrame:
    """Resolve references transitively for every dictionary name.

    The reference graph is a catalogue of bounded size, checked here; chains of
    any length are followed to their end.

    Columns: name, status ('ok' | 'undefined' | 'cycle'), depth (longest chain
    for 'ok', else NULL), refs (sorted reachable names).
    """
    dictionary = pattern_dictionary(pattern_lines).select("name", "regex").coalesce(1).cache()
    if dictionary.count() > MAX_CATALOGUE_ROWS:
        raise ValueError(f"the pattern dictionary has more than {MAX_CATALOGUE_ROWS} names")
    edges = dictionary.select(
        F.col("name").alias("src"), F.explode(F.regexp_extract_all("regex", F.lit(REFERENCE_JAVA), 1)).alias("dst")
    ).distinct()
    paths = _longest_paths(edges)
    defined = dictionary.select(F.col("name").alias("dst"), F.lit(True).alias("_defined"))
    on_cycle = paths.filter("src = dst").select("dst", F.lit(True).alias("_cyclic"))
    summary = (
        paths.join(F.broadcast(defined), "dst", "left")
        .join(F.broadcast(on_cycle), "dst", "left")
        .groupBy(F.col("src").alias("name"))
        .agg(
            F.array_sort(F.collect_set("dst")).alias("refs"),
            F.max("steps").alias("depth"),
            F.max(F.coalesce("_cyclic", F.lit(False))).alias("_cycle"),
            F.max(F.col("_defined").isNull()).alias("_undefined"),
        )
    )
    status = F.when(F.col("_cycle"), "cycle").when(F.col("_undefined"), "undefined").otherwise("ok")
    return dictionary.join(F.broadcast(summary), "name", "left").select(
        "name",
        status.alias("status"),
        F.when(status == "ok", F.coalesce("depth", F.lit(0))).cast("int").alias("depth"),
        F.coalesce("refs", F.array().cast("array<string>")).alias("refs"),
    )


# ---------------------------------------------------------------------------
# Driver-side compilation of a bounded catalogue


def collect_bounded(df: DataFrame, what: str, limit: int = MAX_CATALOGUE_ROWS) -> list:
    """Collect a catalogue table, refusing one that is not small."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it must be a small catalogue")
    return rows


def dictionary_from_lines(pattern_lines: DataFrame) -> dict[str, str]:
    rows = collect_bounded(pattern_dictionary(pattern_lines).select("name", "regex"), "pattern dictionary")
    return {r["name"]: r["regex"] for r in rows}


def count_groups(regex: str) -> int:
    """Number of capturing groups a regex fragment opens."""
    n = 0
    i = 0
    in_class = False
    size = len(regex)
    while i < size:
        ch = regex[i]
        if ch == "\\":
            i += 2
            continue
        if in_class:
            if ch == "]":
                in_class = False
        elif ch == "[":
            in_class = True
            j = i + 1
            if j < size and regex[j] == "^":
                j += 1
            if j < size and regex[j] == "]":
                j += 1
            i = j
            continue
        elif ch == "(":
            if regex.startswith("(?", i):
                if regex.startswith("(?<", i) and not regex.startswith(("(?<=", "(?<!"), i):
                    n += 1
            else:
                n += 1
        i += 1
    return n


# Escapes that stand for a class or a special construct rather than a literal.
_CLASS_ESCAPES = set("dDsSwWbBAzZGhHvVRXNpPkQEe0123456789xuc")
# Inline flags, quoted text, and classes whose end is not the first bracket: no literal is read from these.
_UNREADABLE = re.compile(r"\(\?[a-zA-Z-]+[:)]|\(\?#|\\Q|\[\^?\]|\[[^\]]*(\[|&&)")


def required_literals(pattern: str) -> list[str]:
    """Literal strings that every match of a rule pattern must contain.

    Conservative: only runs of plain characters at the top level of the
    pattern (outside groups, classes and references, not made optional by a
    quantifier) count, and a top-level alternation or a flag that changes
    literal matching gives none. Used as a cheap ``contains`` test before the
    regular expression runs.
    """
    if _UNREADABLE.search(pattern):
        return []
    text = REFERENCE.sub("\x00", pattern)
    runs: list[str] = []
    cur: list[str] = []
    depth = 0
    i = 0
    in_class = False

    def flush() -> None:
        if cur:
            runs.append("".join(cur))
            cur.clear()

    while i < len(text):
        ch = text[i]
        if in_class:
            i += 2 if ch == "\\" else 1
            if ch == "]":
                in_class = False
            continue
        if ch == "\\" and i + 1 < len(text):
            nxt = text[i + 1]
            i += 2
            if depth != 0 or nxt in _CLASS_ESCAPES or nxt.isalnum():
                flush()
                continue
            literal = nxt
        elif ch == "|":
            if depth == 0:
                return []
            i += 1
            continue
        elif ch in "?*{":
            if cur and depth == 0:
                cur.pop()
            flush()
            if ch == "{":
                close = text.find("}", i)
                i = len(text) if close < 0 else close + 1
            else:
                i += 1
            continue
        elif ch in "[":
            flush()
            in_class = True
            i += 1
            continue
        elif ch in "()":
            flush()
            depth += 1 if ch == "(" else -1
            i += 1
            continue
        elif ch in ".^$+\x00":
            flush()
            i += 1
            continue
        else:
            literal = ch
            i += 1
        if depth != 0:
            flush()
        elif i < len(text) and text[i] in "?*{":
            flush()
        else:
            cur.append(literal)
    flush()
    return runs


def prefilter_literal(pattern: str, min_length: int = 2) -> str | None:
    """The longest required literal of a pattern, if it is worth testing first."""
    best = max(required_literals(pattern), key=len, default="")
    return best if len(best) >= min_length else None


# Names of POSIX classes in PCRE, and what Java calls the same sets.
POSIX_CLASSES = {
    "alnum": r"\p{Alnum}", "alpha": r"\p{Alpha}", "ascii": r"\p{ASCII}", "blank": r"\p{Blank}", "cntrl": r"\p{Cntrl}",
    "digit": r"\p{Digit}", "graph": r"\p{Graph}", "lower": r"\p{Lower}", "print": r"\p{Print}", "punct": r"\p{Punct}",
    "space": r"\p{Space}", "upper": r"\p{Upper}", "word": r"\w", "xdigit": r"\p{XDigit}",
}
_CLASS_TOKEN = re.compile(r"\\.|\[:(\^?)(\w+):\]|&&|[\[\]]|[^\\\[\]&]+|&", re.S)


def java_classes(regex: str) -> str:
    """A PCRE regex with its bracket classes as Java reads them.

    POSIX names become properties, and ``[`` and ``&&``, which stand for
    themselves in PCRE, are escaped.
    """
    out, inside, at = [], False, 0
    while at < len(regex):
        if not inside:
            if regex[at] == "[" and (m := re.match(r"\[\^?\]?", regex[at:])):
                out.append(m[0].replace("]", r"\]"))
                at, inside = at + len(m[0]), True
            else:
                step = 2 if regex[at] == "\\" else 1
                out.append(regex[at : at + step])
                at += step
            continue
        m = _CLASS_TOKEN.match(regex, at)
        if m is None:  # a lone backslash ends the text; the regex compiler reports it
            return "".join(out) + regex[at:]
        token, name = m[0], m[2]
        if name in POSIX_CLASSES:
            known = POSIX_CLASSES[name]
            token = known.swapcase() if m[1] and name == "word" else known.replace("\\p", "\\P") if m[1] else known
        elif token.startswith("["):
            token = "\\" + token[0]
            m = re.compile(r"\[").match(regex, at)
        elif token == "&&":
            token = r"&\&"
        elif token == "]":
            inside = False
        out.append(token)
        at = m.end()
    return "".join(out)


class _Expander:
    def __init__(self, dictionary: dict[str, str]):
        self.dictionary = dictionary
        self.memo: dict[str, str] = {}

    def definition(self, name: str, stack: tuple[str, ...] = ()) -> str:
        if name in self.memo:
            return self.memo[name]
        if name in stack:
            raise GrokPatternError("pattern cycle: " + " -> ".join((*stack, name)))
        if name not in self.dictionary:
            raise GrokPatternError(f"undefined pattern {name!r}")
        body = REFERENCE.sub(
            lambda m: "(?:" + self.definition(m.group(1), (*stack, name)) + ")", java_classes(self.dictionary[name])
        )
        self.memo[name] = body
        return body


def capture_key(name: str, suffix: str | None) -> str:
    key = suffix if suffix is not None else name
    raw = key.encode("utf-8")
    if len(raw) > MAX_KEY_BYTES:
        key = raw[:MAX_KEY_BYTES].decode("utf-8", "ignore")
    return key


@dataclass
class CompiledPattern:
    """A rule expanded into one Java regex with numbered capture groups."""

    regex: str
    # Field key, group number, and the regex of a capture that a match may pass by; later keys win.
    captures: list[tuple[str, int, str | None]]
    literal: str | None = None  # a substring every match contains, tested first

    def matches(self, text: Column) -> Column:
        """Whether the pattern occurs in ``text``; a cheap substring test runs first."""
        found = text.rlike(self.regex)
        if self.literal:
            return F.contains(text, F.lit(self.literal)) & found
        return found

    def capture_map(self, text: Column) -> Column:
        """The captured values by key, without captures that took no part in the match."""
        values: dict[str, list[Column]] = {}
        for key, group, optional in self.captures:
            value = F.regexp_extract(text, self.regex, group)
            if optional is not None:
                # Spark gives '' for a group that took no part; a group that cannot match '' took none then.
                value = F.when((value != "") | F.lit("").rlike(f"{REGEX_FLAGS}^(?:{optional})$"), value)
            values.setdefault(key, []).insert(0, value)
        if not values:
            return empty_map()
        pairs = F.create_map(*(x for key, found in values.items() for x in (F.lit(key), F.coalesce(*found))))
        if all(optional is None for _, _, optional in self.captures):
            return pairs
        return F.map_filter(pairs, lambda key, value: value.isNotNull())


def _optional(pattern: str, reference: re.Match) -> bool:
    """Whether a match of the pattern might pass by a reference in it: told from its surroundings, on the safe side."""
    own = REFERENCE.sub("", pattern)
    return "|" in own or "(" in own or pattern[reference.end() : reference.end() + 1] in ("?", "*", "{")


def compile_pattern(pattern: str, dictionary: dict[str, str], expander: _Expander | None = None) -> CompiledPattern:
    expander = expander or _Expander(dictionary)
    parts: list[str] = []
    captures: list[tuple[str, int, str | None]] = []
    group = 0
    pos = 0
    for m in REFERENCE.finditer(pattern):
        literal = java_classes(pattern[pos : m.start()])
        group += count_groups(literal)
        parts.append(literal)
        body = expander.definition(m.group(1))
        group += 1
        captures.append((capture_key(m.group(1), m.group(2)), group, body if _optional(pattern, m) else None))
        group += count_groups(body)
        parts.append("(" + body + ")")
        pos = m.end()
    parts.append(java_classes(pattern[pos:]))
    return CompiledPattern(REGEX_FLAGS + "".join(parts), captures, prefilter_literal(pattern))


@dataclass
class CompiledRule:
    order: int
    pattern: CompiledPattern
    tags: list[str] = field(default_factory=list)


class RuleSet:
    """An ordered, compiled rule set that annotates a message column."""

    def __init__(self, rules: list[CompiledRule]):
        self.rules = sorted(rules, key=lambda r: r.order)

    @classmethod
    def compile(cls, rules: list[tuple[int, str, list[str]]], dictionary: dict[str, str]) -> "RuleSet":
        expander = _Expander(dictionary)
        return cls(
            [CompiledRule(order, compile_pattern(p, dictionary, expander), list(tags or [])) for order, p, tags in rules]
        )

    @classmethod
    def from_tables(
        cls,
        grok_rules: DataFrame,
        pattern_lines: DataFrame,
        rule_set: str,
        custom_patterns: dict[str, str] | None = None,
    ) -> "RuleSet":
        """Compile one rule set; custom patterns are registered after the directory."""
        dictionary = dictionary_from_lines(pattern_lines)
        dictionary.update(custom_patterns or {})
        rows = collect_bounded(
            grok_rules.filter(F.col("rule_set") == rule_set).select("rule_order", "pattern", "tags").distinct(),
            "rule set",
        )
        ruleset = cls.compile([(r["rule_order"], r["pattern"], r["tags"]) for r in rows], dictionary)
        ruleset.validate(grok_rules.sparkSession)
        return ruleset

    def with_key_prefix(self, prefix: str) -> "RuleSet":
        """The same rules with ``prefix`` before every capture's key."""
        return RuleSet([
            replace(r, pattern=replace(r.pattern, captures=[(capture_key(prefix + k, None), *rest) for k, *rest in r.pattern.captures]))
            for r in self.rules
        ])

    def validate(self, spark: SparkSession) -> None:
        """Compile every regex in the JVM once, before any row is read."""
        if not self.rules:
            return
        probe = spark.range(1).select(*[F.lit("").rlike(r.pattern.regex) for r in self.rules])
        try:
            probe.collect()
        except Exception as exc:
            raise GrokPatternError(f"a rule does not compile: {exc}") from exc

    def rule_order(self, text: Column) -> Column:
        """Order of the first rule whose regex occurs in ``text``; NULL if none."""
        expr = None
        for r in self.rules:
            cond = r.pattern.matches(text)
            expr = F.when(cond, F.lit(r.order)) if expr is None else expr.when(cond, F.lit(r.order))
        if expr is None:
            return F.lit(None).cast("int")
        return expr.cast("int")

    def captures(self, text: Column, order: Column) -> Column:
        """Captures of the winning rule as a map; empty when unmatched."""
        expr = None
        for r in self.rules:
            cond = order == F.lit(r.order)
            value = r.pattern.capture_map(text)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        if expr is None:
            return empty_map()
        return expr.otherwise(empty_map()).cast(MAP_TYPE)

    def tags(self, order: Column) -> Column:
        """Tags the winning rule adds; empty when unmatched."""
        expr = None
        empty = F.array().cast("array<string>")
        for r in self.rules:
            value = F.array(*[F.lit(t) for t in r.tags]).cast("array<string>") if r.tags else empty
            cond = order == F.lit(r.order)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        return empty if expr is None else expr.otherwise(empty)

    def annotate(self, df: DataFrame, message: str = "message", with_captures: bool = True) -> DataFrame:
        """Add ``rule_order``, ``rule_tags`` and (optionally) ``captures``.

        The rule index is computed once and the captures read it, so each
        message runs the rule chain once plus one extraction per capture of
        its winning rule.
        """
        text = F.coalesce(F.col(message), F.lit(""))
        out = df.withColumn("rule_order", self.rule_order(text))
        out = out.withColumn("rule_tags", self.tags(F.col("rule_order")))
        if with_captures:
            out = out.withColumn("captures", self.captures(text, F.col("rule_order")))
        return out


def grok_extract(messages: DataFrame, pattern: str, dictionary: dict[str, str], message: str = "message") -> DataFrame:
    """Rows whose message contains a match of one pattern, with its captures."""
    compiled = compile_pattern(pattern, dictionary)
    text = F.coalesce(F.col(message), F.lit(""))
    return messages.filter(compiled.matches(text)).withColumn("captures", compiled.capture_map(text))
