"""Message-queue partition assignment: CRC-32 keys, random keys and failover.

A record's key picks a target partition (``key mod n``). When the target is
unavailable, the producer steps forward cyclically to the next available
partition, trying ``n - 1`` candidates; with none available it ends on
``(target + n - 1) mod n``.

The failover remap is a per-topic table of ``n`` rows built from the
partition-status catalogue with window functions. Records are assigned by a
broadcast hash join on ``target`` -- the remap has one row per partition of
one topic, a size fixed by the catalogue (checked before broadcasting).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.text import crc32_text

MAX_PARTITIONS_PER_TOPIC = 1_000_000


def failover_remap(partition_status: DataFrame) -> DataFrame:
    """Per topic, map every target partition to the partition actually used.

    Columns: topic, target, partition, n, available (of the chosen partition).
    """
    status = partition_status.dropDuplicates(["topic", "partition"])
    by_topic = Window.partitionBy("topic")
    forward = Window.partitionBy("topic").orderBy("partition").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    avail = F.when(F.col("available"), F.col("partition"))
    remap = status.select(
        "topic",
        F.col("partition").alias("target"),
        F.count(F.lit(1)).over(by_topic).alias("n"),
        F.first(avail, ignorenulls=True).over(forward).alias("_next"),
        F.min(avail).over(by_topic).alias("_wrap"),
    )
    fallback = F.pmod(F.col("target") + F.col("n") - F.lit(1), F.col("n"))
    remap = remap.select(
        "topic", "target", F.coalesce("_next", "_wrap", fallback).cast("int").alias("partition"), "n"
    )
    chosen = status.select(
        "topic", F.col("partition").alias("_p"), F.col("available").alias("chosen_available")
    )
    return remap.join(chosen, (remap["topic"] == chosen["topic"]) & (remap["partition"] == chosen["_p"]), "left").select(
        remap["topic"], "target", "partition", "n", "chosen_available"
    )


class TopicPartitions:
    """The failover remap of one topic, with its partition count."""

    def __init__(self, partition_status: DataFrame, topic: str):
        self.topic = topic
        remap = failover_remap(partition_status.filter(F.col("topic") == topic)).drop("topic")
        rows = remap.select("n").limit(1).collect()
        self.n = int(rows[0]["n"]) if rows else 0
        if self.n > MAX_PARTITIONS_PER_TOPIC:
            raise ValueError(f"topic {topic!r} has {self.n} partitions; too many to broadcast the remap")
        self.remap = remap

    def assign(self, df: DataFrame, key: Column, target_col: str = "_target") -> DataFrame:
        """Add ``partition`` (after failover) and ``chosen_available`` for an integer key."""
        if self.n == 0:
            raise ValueError(f"topic {self.topic!r} has no partitions")
        with_target = df.withColumn(target_col, F.pmod(key, F.lit(self.n)).cast("int"))
        remap = F.broadcast(self.remap.select(F.col("target").alias(target_col), "partition", "chosen_available"))
        return with_target.join(remap, target_col, "left").drop(target_col)


def assign_partitions(records: DataFrame, partition_status: DataFrame, topics: set[str], key: Column) -> DataFrame:
    """Add ``partition`` (after failover) and ``chosen_available`` to records whose ``topic`` is one of ``topics``."""
    status = partition_status.filter(F.col("topic").isin(*topics)).select("topic", "partition").distinct()
    sizes = {r.topic: r.n for r in status.groupBy("topic").agg(F.count("*").alias("n")).collect()}
    if missing := topics - set(sizes):
        raise ValueError(f"topic {min(missing)!r} has no partitions")
    if sum(sizes.values()) > MAX_PARTITIONS_PER_TOPIC:
        raise ValueError("too many partitions to broadcast the remap")
    size = F.element_at(F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair)), F.col("topic"))
    remap = failover_remap(partition_status.filter(F.col("topic").isin(*topics))).drop("n")
    with_target = records.withColumn("target", F.pmod(key, size).cast("int"))
    return with_target.join(F.broadcast(remap), ["topic", "target"], "left").drop("target")


def crc_key(text: Column) -> Column:
    """Partition key: CRC-32 of the rendered text's UTF-8 bytes."""
    return crc32_text(text)


def retry_stable_random_key(seed: str, *cols: Column | str) -> Column:
    """A pseudo-random non-negative key that is the same on every rerun and retry.

    Derived from a hash of the seed and the record's identity, so a retried
    task re-sends a record to the same partition.
    """
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(2**31 - 1))
