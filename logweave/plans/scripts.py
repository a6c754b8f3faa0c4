"""Script destinations: user callbacks fed with rendered text, parameters, typed
pairs or whole messages, and the outcome counts of their deliveries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions import fields as fl
from logweave.functions import template
from logweave.operators.callbacks import (
    OUTCOME_CAST, OUTCOME_DROP, OUTCOME_ERROR, OUTCOME_SUCCESS, Message, Script, run_script, run_scripts, typed_pairs, with_typed_pairs,
)
from logweave.operators.ordinal import with_ordinal
from logweave.plans import messages as msg
from logweave.plans.parsing import PARSED_TOPIC
from logweave.operators.partitioning import TopicPartitions, crc_key
from logweave.sources.tables import read_table

ARRIVAL_ORDER = ["received_ts", "seq"]

# Script defaults and the typed globals that override them.
SCRIPT_DEFAULTS = {"batch_size": 50, "index": "default"}
SCRIPT_GLOBALS = {"batch_size": 100, "index": "logs"}
# Constant pair every typed-pairs callback receives.
CONSTANT_PAIRS = {"foo.bar": "baz"}


class RecordingScript(Script):
    """Records what it receives together with the globals it runs with."""

    def __init__(self, globals_: dict):
        settings = dict(SCRIPT_DEFAULTS)
        settings.update(globals_)
        self.batch_size = int(settings["batch_size"])
        self.index = str(settings["index"])
        self.initialised = False

    def init(self) -> None:
        self.initialised = True

    def queue(self, item: dict):
        if not self.initialised:
            raise RuntimeError("queue called before init")
        return {"batch_size": self.batch_size, "index": self.index}


def callback_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message, the callback's view: rendered text, parameter pairs and typed globals."""
    df = msg.messages(spark, tables_dir)
    prepared = df.select(
        "seq",
        template.render("${MESSAGE}").alias("text"),
        F.create_map(
            F.lit("host"), F.coalesce(F.col("host"), F.lit("")),
            F.lit("prio"), F.coalesce(F.col("pri").cast("string"), F.lit("")),
        ).alias("params"),
    )
    schema = T.StructType([*prepared.schema]).add("batch_size", "integer").add("index", "string")
    globals_ = dict(SCRIPT_GLOBALS)
    return run_script(prepared, lambda: RecordingScript(globals_), schema)


class TypedPairsScript(Script):
    """Accepts every message, and reports whether 'some-int' came as an integer or as text."""

    def queue(self, pairs: dict):
        value = pairs.get("some-int")
        return {"some_int_text" if isinstance(value, str) else "some_int": value}


def typed_pairs_callback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed pairs to a script under fallback-to-string; outcome per message."""
    named = {name: F.col(name) for name in ("host", "program", "message")} | {"some-int": fl.field_value("some-int")}
    constants = {name: F.lit(value) for name, value in CONSTANT_PAIRS.items()}
    pairs = F.create_map(*(c for name, value in (named | constants).items() for c in (F.lit(name), value)))
    prepared = with_typed_pairs(msg.messages(spark, tables_dir), pairs, ["some-int"]).select("seq", "pairs", "ints")
    schema = T.StructType().add("seq", "long").add("some_int", "integer").add("some_int_text", "string").add("outcome", "string")
    return run_script(prepared, TypedPairsScript, schema, typed_pairs(["some-int"], "fallback-to-string"), keep_dropped=True)


class CheckingScript(Script):
    """Fails on empty messages and refuses negative numbers."""

    def queue(self, pairs: dict):
        if not pairs.get("MESSAGE"):
            raise ValueError("empty message")
        return pairs.get("some-int", 0) >= 0


def typed_script_delivery(
    spark: SparkSession,
    tables_dir: str,
    make_script: Callable[[], Script] = CheckingScript,
    scopes: Sequence[str] = ("nv-pairs",),
    ints: Sequence[str] = ("some-int",),
    on_error: str = "drop-message",
) -> DataFrame:
    """What became of every message that a script was to get as typed pairs, counted by reason."""
    pairs = template.value_pairs(fl.current_pairs("fields"), list(scopes), [], {})
    prepared = with_typed_pairs(msg.messages(spark, tables_dir), pairs, list(ints)).select("pairs", "ints")
    outcomes = run_script(prepared, make_script, T.StructType().add("outcome", "string"), typed_pairs(list(ints), on_error), keep_dropped=True)
    reason = F.col("outcome")
    for outcome, name in ((OUTCOME_SUCCESS, "delivered"), (OUTCOME_DROP, "refused")):
        reason = F.when(F.col("outcome") == outcome, name).otherwise(reason)
    counts = outcomes.groupBy(reason.alias("reason")).agg(F.count("*").alias("n"))
    outcome = F.when(F.col("reason") == "delivered", OUTCOME_SUCCESS).otherwise(OUTCOME_DROP)
    return counts.select("reason", outcome.alias("outcome"), "n")


class SessionLineScript(Script):
    """Writes a line per message: when it came, from where, who was logged in, and what it says."""

    def queue(self, message: Message):
        if not message["MESSAGE"]:
            raise ValueError("empty message")
        if not message["session.user"]:
            message["session.user"] = "-"
        return {"line": f"{message.received_epoch} {message.render('${HOST} ${session.user} ${MESSAGE}')}"}


def raw_script_destination(spark: SparkSession, tables_dir: str, make_script: Callable[[], Script] = SessionLineScript) -> DataFrame:
    """Every whole message to a script, and the line that it writes; a failing script drops that message only."""
    schema = T.StructType().add("seq", "long").add("outcome", "string").add("line", "string")
    done = run_script(msg.messages(spark, tables_dir), make_script, schema, Message, keep_dropped=True)
    return done.withColumn("outcome", F.when(F.col("outcome") == OUTCOME_SUCCESS, OUTCOME_SUCCESS).otherwise(OUTCOME_DROP))


class CounterScript(Script):
    """Prints each text with its running arrival counter."""

    def queue(self, item: tuple[str, int]):
        text, counter = item
        return {"line": f"{text} {counter}"}


def script_counter_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two script destinations (formatted text and raw message) with arrival counters.

    The arrival counter is the exact global arrival number, computed once for
    both destinations without a single-task window.
    """
    df = msg.messages(spark, tables_dir).select("seq", "received_ts", "message", template.render("${MESSAGE}").alias("text"))
    numbered = with_ordinal(df, ARRIVAL_ORDER, F.unix_seconds("received_ts"))
    prepared = numbered.select("seq", (F.col("ordinal") + 1).cast("bigint").alias("counter"), "text", "message")
    schema = T.StructType().add("destination", "string").add("seq", "long").add("counter", "long").add("line", "string")
    scripts = {
        "formatted": (CounterScript, lambda row: (row["text"], row["counter"])),
        "raw": (CounterScript, lambda row: (Message(row)["MESSAGE"], row["counter"])),
    }
    return run_scripts(prepared, scripts, schema)


class AcceptingScript(Script):
    """Takes every message."""

    def queue(self, pairs: dict):
        return True


def delivery_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts per destination: a typed script (drop-message) and the parsed-message queue."""
    df = msg.messages(spark, tables_dir)
    value = F.create_map(F.lit("some-int"), fl.field_value("some-int"))
    called = run_script(
        with_typed_pairs(df, value, ["some-int"]).select("pairs", "ints"), AcceptingScript,
        T.StructType().add("outcome", "string"), typed_pairs(["some-int"]), keep_dropped=True,
    )
    outcome = F.when(F.col("outcome") == OUTCOME_CAST, OUTCOME_DROP).otherwise(F.col("outcome"))
    typed = called.select(F.lit("typed").alias("destination"), outcome.alias("outcome"))
    partitions = TopicPartitions(read_table(spark, tables_dir, "partition_status"), PARSED_TOPIC)
    queue = partitions.assign(df.select("host"), crc_key(F.col("host"))).select(
        F.lit("queue").alias("destination"),
        F.when(F.coalesce(F.col("chosen_available"), F.lit(False)), F.lit(OUTCOME_SUCCESS))
        .otherwise(F.lit(OUTCOME_ERROR))
        .alias("outcome"),
    )
    return typed.unionByName(queue).groupBy("destination", "outcome").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables registered as views), used to
# test the jobs above against an independent formulation.

# DuckDB: script counter destinations.
SCRIPT_COUNTER_DESTINATIONS_SQL = r"""
WITH o AS (SELECT seq, coalesce(message, '') AS text, row_number() OVER (ORDER BY received_ts, seq) AS counter FROM log_messages)
SELECT d.destination, seq, counter, text || ' ' || counter::VARCHAR AS line
FROM o, (VALUES ('formatted'), ('raw')) d(destination)"""

# DuckDB: typed pairs callback.
TYPED_PAIRS_CALLBACK_SQL = msg.CURRENT_FIELD_VALUES_SQL + r""",
typed AS (
  SELECT seq, some_int_raw,
         CASE WHEN regexp_full_match(some_int_raw, '\s*[+-]?[0-9]+') THEN try_cast(trim(some_int_raw) AS INTEGER) END AS v
  FROM pairs
)
SELECT seq, v AS some_int, CASE WHEN some_int_raw IS NOT NULL AND v IS NULL THEN some_int_raw END AS some_int_text,
       'success' AS outcome
FROM typed"""


# DuckDB: lines that the session-line script writes.
RAW_SCRIPT_DESTINATION_SQL = msg.CURRENT_FIELD_VALUES_SQL + r"""
SELECT seq, CASE WHEN message <> '' THEN 'success' ELSE 'drop' END AS outcome,
       CASE WHEN message <> '' THEN (epoch_us(received_ts) // 1000000)::VARCHAR || ' ' || host || ' '
            || coalesce(nullif(session_user, ''), '-') || ' ' || message END AS line
FROM pairs"""

# DuckDB: outcomes of the checking script.
TYPED_SCRIPT_DELIVERY_SQL = msg.CURRENT_FIELD_VALUES_SQL + r""",
typed AS (
  SELECT some_int_raw, (SELECT list_last(list_filter(fields, lambda x: x.name = 'MESSAGE')).value) AS renamed, message,
         CASE WHEN regexp_full_match(some_int_raw, '\s*[+-]?[0-9]+') THEN try_cast(trim(some_int_raw) AS INTEGER) END AS v
  FROM pairs
),
reasons AS (
  SELECT CASE WHEN some_int_raw IS NOT NULL AND v IS NULL THEN 'cast' WHEN coalesce(renamed, message, '') = '' THEN 'error'
              WHEN v < 0 THEN 'refused' ELSE 'delivered' END AS reason
  FROM typed
)
SELECT reason, CASE WHEN reason = 'delivered' THEN 'success' ELSE 'drop' END AS outcome, count(*) AS n FROM reasons GROUP BY reason"""
