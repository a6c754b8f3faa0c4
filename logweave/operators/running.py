"""Running totals along a key's time line, however busy the key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.text import floor_to_seconds


def with_running(events: DataFrame, key: str, at: str, sums: list[str], greatest: list[str], stretch_s: int = 3600) -> DataFrame:
    """``events`` with the sums and greatest values of some columns over all events of the same key at earlier times.

    Every key's events are cut into stretches of time. A small table of totals per
    stretch is summed up along the time line, so that a window only ever sorts the
    events of one key and stretch.
    """
    totals = {c: F.sum for c in sums} | {c: F.max for c in greatest}
    cut = events.withColumn("_stretch", floor_to_seconds(F.col(at), stretch_s))
    by_stretch = cut.groupBy(key, "_stretch").agg(*(total(c).alias(c) for c, total in totals.items()))
    before = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_stretch.select(key, "_stretch", *(total(c).over(before).alias(f"_carried_{c}") for c, total in totals.items()))
    # Events of the same time do not count: a range up to one microsecond before.
    within = Window.partitionBy(key, "_stretch").orderBy(F.unix_micros(at)).rangeBetween(Window.unboundedPreceding, -1)
    found = cut.select("*", *(total(c).over(within).alias(f"_within_{c}") for c, total in totals.items())).join(carried, [key, "_stretch"])
    zero = F.lit(0)
    both = {c: F.coalesce(f"_carried_{c}", zero) + F.coalesce(f"_within_{c}", zero) for c in sums}
    both |= {c: F.greatest(f"_carried_{c}", f"_within_{c}") for c in greatest}
    return found.select(*events.columns, *(value.alias(f"running_{c}") for c, value in both.items()))
