"""A global string-to-string state driven by an ordered log of reads and writes.

A write (non-NULL ``v``) stores ``k = v``; the last write wins and nothing
expires. A read (NULL ``v``) sees the latest earlier write to the same key, or
'' when the key was never set. Operations are ordered by ``(ts, seq)``;
replayed operations repeat the whole row.

* ``final_state`` is a plain aggregation; partial aggregation keeps one
  candidate per key per task, so a hot key costs no more than a cold one.
* ``answer_reads`` is an as-of lookup. A window partitioned by key would put a
  hot key's whole history in one task, so a key's operations are cut into
  stretches of time. The last write of each stretch is carried forward in a
  small table, and only the operations of one stretch share a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Length of a stretch of one key's operations.
STRETCH_S = 600


def final_state(ops: DataFrame) -> DataFrame:
    """One row per key with a write: the v, ts and seq of its last write."""
    writes = ops.filter(F.col("v").isNotNull())
    last = writes.groupBy("k").agg(F.max(F.struct("ts", "seq", "v")).alias("_w"))
    return last.select("k", F.col("_w.v").alias("v"), F.col("_w.ts").alias("ts"), F.col("_w.seq").alias("seq"))


def answer_reads(ops: DataFrame, stretch_s: int = STRETCH_S, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per read (copies included): seq, k and the value it sees, and other columns to ``keep``."""
    cut = ops.select("seq", "ts", "k", "v", *keep, F.floor(F.unix_seconds("ts") / F.lit(stretch_s)).alias("stretch"))
    upto = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    last_writes = cut.groupBy("k", "stretch").agg(F.max(F.when(F.col("v").isNotNull(), F.struct("ts", "seq", "v"))).alias("last"))
    carried = last_writes.select(
        "k", "stretch", F.last("last.v", ignorenulls=True).over(upto(Window.partitionBy("k").orderBy("stretch"))).alias("carried")
    )
    seen = F.last("v", ignorenulls=True).over(upto(Window.partitionBy("k", "stretch").orderBy("ts", "seq")))
    reads = cut.withColumn("seen", seen).filter(F.col("v").isNull())
    return reads.join(carried, ["k", "stretch"]).select("seq", "k", F.coalesce("seen", "carried", F.lit("")).alias("value"), *keep)
