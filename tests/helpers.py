"""Result comparison helpers: multisets of normalised rows."""

import collections
import datetime
import math

import duckdb

TABLES = [
    "log_messages", "raw_frames", "stored_documents", "process_listings",
    "state_ops", "partition_status", "grok_rules", "pattern_lines",
]


def norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(df):
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def duckdb_rows(sql, tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return collections.Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())
