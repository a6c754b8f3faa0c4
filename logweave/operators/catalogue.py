"""First match among any number of ordered line rules.

A ``CASE WHEN`` chain has a branch per rule, which is fine for tens of rules.
Fleets of many devices need thousands, and their catalogue grows. Here rules are
rows, and each message meets only the rules that it is likely to match.

A rule is a sample line in which every run of digits stands for any number. With
each run of digits cut to one ``0``, in rules and messages alike, a rule matches
exactly if it is a part of the message. Such a *shape* is looked up like this:

* Each rule is posted under one piece of its text: the one that fewest rules have,
  such as the piece with a device's name.
* Each distinct message shape is cut into its pieces, as hashes. Those that equal
  a posted piece give the candidates, and only these are compared as text.
* The smallest identifier wins, and the numbers are cut out of the message itself.

Every step is a join or an aggregation, so neither table has to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.session import materialize

NUMBER = "[0-9]+"
#: Lengths of the pieces; a rule is posted under a piece of the greatest length that it has room for.
PIECE_LENGTHS = (16, 4, 1)


def line_shape(text: Column) -> Column:
    """The text with each run of ASCII digits cut to a single ``0``; NULL as ''."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), NUMBER, "0")


def pieces(text: Column, length: int) -> Column:
    """Hashes of the distinct pieces of ``length`` characters, in time proportional to the text."""
    found = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
    return F.transform(F.array_distinct(found), lambda piece: F.xxhash64(piece))


def line_rules(samples: DataFrame, rule_id: str, line: str) -> DataFrame:
    """The catalogue made of sample lines: rule_id and shape, each shape once with its smallest identifier."""
    shaped = samples.where(F.col(line) != "").select(F.col(rule_id).alias("rule_id"), line_shape(F.col(line)).alias("rule"))
    return shaped.groupBy("rule").agg(F.min("rule_id").alias("rule_id"))


def _posted(rules: DataFrame) -> DataFrame:
    """Each rule with the hash of its rarest piece, as ``piece``, and the piece's ``length``."""
    longest = own = F
    for length in PIECE_LENGTHS:
        fits = F.length("rule") >= length
        longest, own = longest.when(fits, F.lit(length)), own.when(fits, pieces(F.col("rule"), length))
    rules = rules.withColumn("length", longest)
    spread = rules.select("rule_id", F.explode(own).alias("piece"))
    shared = spread.groupBy("piece").agg(F.count("*").alias("n"))
    rarest = spread.join(shared, "piece").groupBy("rule_id").agg(F.min_by("piece", F.struct("n", "piece")).alias("piece"))
    return rules.join(rarest, "rule_id")


def first_rules(messages: DataFrame, rules: DataFrame, message: str = "message") -> DataFrame:
    """``messages`` with the first rule found in each, and the numbers that it matched.

    ``rules`` has a unique ``rule_id`` and its ``rule`` (see ``line_rules``); rules
    are tried by ascending identifier. Adds ``rule_id``, NULL where no rule
    matches, and ``numbers``, the digits at the rule's number places at its
    leftmost match, in order.
    """
    # Written, since the identifiers of the rows have to stay as they are.
    shapes = messages.select(line_shape(F.col(message)).alias("shape")).where("shape != ''").distinct()
    shapes = materialize(shapes.withColumn("shape_id", F.monotonically_increasing_id()), "line-shapes")
    posted = materialize(_posted(rules), "line-rules")

    lengths = [r.length for r in posted.select("length").distinct().collect()] or PIECE_LENGTHS[:1]
    found = F.flatten(F.array(*(pieces(F.col("shape"), length) for length in lengths)))
    candidates = (
        shapes.select("shape_id", F.explode(found).alias("piece"))
        .join(posted.select("piece", "rule_id"), "piece")
        .select("shape_id", "rule_id")
    )
    compared = candidates.join(shapes, "shape_id").join(posted.select("rule_id", "rule"), "rule_id").where(F.contains("shape", "rule"))
    ahead = F.substr("shape", F.lit(1), F.instr("shape", F.col("rule")) - 1)
    # How many numbers come before the match, and how many are in it.
    match = F.struct("rule_id", F.regexp_count(ahead, F.lit("0")).alias("skip"), F.regexp_count("rule", F.lit("0")).alias("n"))
    first = compared.groupBy("shape_id").agg(F.min(match).alias("_match"))
    matched = first.join(shapes, "shape_id").select(F.md5("shape").alias("_shape"), "_match")

    numbers = F.slice(F.regexp_extract_all(F.col(message), F.lit(NUMBER), 0), F.col("_match.skip") + 1, F.col("_match.n"))
    none = F.array().cast("array<string>")
    return (
        messages.withColumn("_shape", F.md5(line_shape(F.col(message))))
        .join(matched, "_shape", "left")
        .withColumn("rule_id", F.col("_match.rule_id"))
        .withColumn("numbers", F.coalesce(numbers, none))
        .drop("_shape", "_match")
    )
