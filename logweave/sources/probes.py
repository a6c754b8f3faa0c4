"""Process-table captures: splitting listings into typed process rows.

A capture is a header line followed by one line per process with
right-aligned pid, cpu, rss and vsize and a command that may contain spaces.
Lines are split with built-in ``split``/``posexplode`` and the columns with
one anchored regular expression, so parsing stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# First four runs of non-space characters, then the rest from the fifth run.
PROCESS_LINE = r"(?s)^ *([^ ]*) *([^ ]*) *([^ ]*) *([^ ]*) *(.*)"
PROCESS_COLUMNS = ["pid", "cpu", "rss", "vsize", "cmd"]
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"


def listing_lines(listing: Column) -> Column:
    """Lines of a listing; a final '\\n' does not start a new line."""
    pieces = F.split(listing, "\n", -1)
    return F.when(F.endswith(listing, F.lit("\n")), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)


def process_line_runs(listings: DataFrame) -> DataFrame:
    """One row per process line (header skipped) with the raw text of each column.

    Input columns: snapshot_id, host, ts, listing. NULL listings give nothing.
    Output adds line_no (1-based line number, from 2) and pid/cpu/rss/vsize/cmd text.
    """
    exploded = listings.filter(F.col("listing").isNotNull()).select(
        "snapshot_id", "host", "ts", F.posexplode(listing_lines(F.col("listing"))).alias("_pos", "_line")
    )
    lines = exploded.filter(F.col("_pos") >= 1).withColumn("line_no", (F.col("_pos") + 1).cast("int"))
    return lines.select(
        "snapshot_id",
        "host",
        "ts",
        "line_no",
        *[F.regexp_extract("_line", PROCESS_LINE, i + 1).alias(f"{name}_text") for i, name in enumerate(PROCESS_COLUMNS)],
    )


def integer_or_null(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def decimal_or_null(text: Column, type_: str = "double") -> Column:
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(type_))


def process_rows(listings: DataFrame) -> DataFrame:
    """Typed process rows: pid, cpu, rss, vsize (NULL when missing or not a number) and cmd."""
    runs = process_line_runs(listings)
    return runs.select(
        "snapshot_id",
        "host",
        "ts",
        "line_no",
        integer_or_null(F.col("pid_text")).alias("pid"),
        decimal_or_null(F.col("cpu_text")).alias("cpu"),
        integer_or_null(F.col("rss_text")).alias("rss"),
        integer_or_null(F.col("vsize_text")).alias("vsize"),
        F.col("cmd_text").alias("cmd"),
    )
