"""Thin writers that put a job's payload table on storage.

Each job builds its payload as a DataFrame (testable without a network);
these functions only decide the layout. All writes are distributed: no
payload passes through the driver, and ordered outputs are written from a
range-partitioned sort, whose part files are in order by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_records(records: DataFrame, path: str, mode: str = "append") -> None:
    """Queue records into one folder per topic (the topic's output table)."""
    records.write.mode(mode).partitionBy("topic").parquet(path)


def write_partitioned(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """One output folder per value of ``column`` (routes, destinations, consumers)."""
    df.write.mode(mode).partitionBy(column).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append (or overwrite) a parquet table, e.g. ingested messages."""
    df.write.mode(mode).parquet(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per row as text lines."""
    df.select(F.to_json(F.struct(*df.columns)).alias("value")).write.mode(mode).text(path)


def write_text_column(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """The rows' ``column`` as text lines, in no particular order."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def write_ordered_lines(df: DataFrame, order: str, column: str, path: str) -> None:
    """Lines sorted by ``order`` into one text output; part files are in order by name."""
    df.orderBy(order).select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def write_documents(df: DataFrame, key: str, body: str, path: str) -> None:
    """One document per key, in a folder per key value (feeds per host)."""
    df.select(key, F.col(body).alias("value")).write.mode("overwrite").partitionBy(key).text(path)


def append_days(df: DataFrame, path: str) -> None:
    """Rows added to one folder per ``day``, in files of even size."""
    df.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)
