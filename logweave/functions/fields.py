"""Dynamic name/value pairs of a message, as JVM-side column expressions.

A message carries ``fields`` as an ordered list of ``(name, value)`` pairs set
upstream; a name may repeat and the later pair is the current value. These
helpers turn that list into the current ``map<string,string>``, read and
write single pairs, and select or rename pairs by glob, all with built-in
higher-order functions so no row leaves the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.sources.tables import FIELD_PAIR

PAIRS_TYPE = T.ArrayType(FIELD_PAIR)
MAP_TYPE = T.MapType(T.StringType(), T.StringType())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pair_list(fields: Column | str = "fields") -> Column:
    """The pair list with NULL read as empty and nameless pairs dropped."""
    arr = F.coalesce(_col(fields), F.array().cast(PAIRS_TYPE))
    return F.filter(arr, lambda p: p["name"].isNotNull())


def current_pairs(fields: Column | str = "fields") -> Column:
    """``map<string,string>`` of current values: a repeated name keeps its later value."""
    arr = pair_list(fields)
    latest = F.filter(
        arr,
        lambda p, i: ~F.exists(F.slice(arr, i + 2, F.size(arr)), lambda q: q["name"] == p["name"]),
    )
    return F.map_from_entries(latest)


def empty_map() -> Column:
    return F.create_map().cast(MAP_TYPE)


def field_value(name: str, fields: Column | str = "fields") -> Column:
    """Current value of one pair from the raw pair list (NULL when absent)."""
    matches = F.filter(pair_list(fields), lambda p: p["name"] == F.lit(name))
    return F.try_element_at(matches, F.lit(-1))["value"]


def map_value(pairs: Column, name: str) -> Column:
    """Value of ``name`` in a pairs map (NULL when absent)."""
    return F.try_element_at(pairs, F.lit(name))


def set_pair(pairs: Column, name: str, value: Column) -> Column:
    """Add ``name = value`` to a pairs map, overwriting an existing value."""
    others = F.map_filter(pairs, lambda k, v: k != F.lit(name))
    return F.map_concat(others, F.create_map(F.lit(name), value.cast("string")))


def merge_pairs(base: Column, update: Column) -> Column:
    """``base`` with every pair of ``update`` added or overwritten."""
    kept = F.map_filter(base, lambda k, v: ~F.map_contains_key(update, k))
    return F.map_concat(kept, update)


def override_pairs(base: Column, values: dict[str, Column]) -> Column:
    """``base`` with the pairs named in ``values`` added or overwritten.

    The names are literals, so the filter is a plain ``IN`` test.
    """
    kept = F.map_filter(base, lambda k, v: ~k.isin(*values))
    args = [x for name, value in values.items() for x in (F.lit(name), value.cast("string"))]
    return F.map_concat(kept, F.create_map(*args))


def glob_regex(glob: str) -> str:
    """Java regex for a whole-name glob: ``*`` any run, ``?`` one character."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "(?s)^" + "".join(out) + r"\z"


def select_pairs(pairs: Column, globs: list[str]) -> Column:
    """Keep pairs whose name matches any of ``globs``."""
    patterns = [glob_regex(g) for g in globs]

    def keep(k: Column, v: Column) -> Column:
        cond = F.lit(False)
        for p in patterns:
            cond = cond | k.rlike(p)
        return cond

    return F.map_filter(pairs, keep)


def rekey_pairs(pairs: Column, glob: str, shift: int) -> Column:
    """Drop the first ``shift`` characters of names matching ``glob``.

    A renamed pair wins over an unrenamed pair that ends up with the same name.
    """
    pattern = glob_regex(glob)
    entries = F.map_entries(pairs)
    renamed = F.transform(
        F.filter(entries, lambda e: e["key"].rlike(pattern)),
        lambda e: F.struct(F.substring(e["key"], shift + 1, 1 << 30).alias("key"), e["value"].alias("value")),
    )
    kept = F.filter(
        entries,
        lambda e: ~e["key"].rlike(pattern) & ~F.exists(renamed, lambda r: r["key"] == e["key"]),
    )
    return F.map_from_entries(F.concat(kept, renamed))

