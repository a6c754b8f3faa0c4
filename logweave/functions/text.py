"""Text formatting column functions: dates, JSON, XML escaping, CRC-32 keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def iso_date(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS+00:00`` in UTC whatever the session zone, fractions dropped."""
    seconds = F.pmod(F.unix_seconds(ts), F.lit(86400))
    parts = [F.lpad(F.floor(F.pmod(seconds, F.lit(60 * unit)) / unit).cast("string"), 2, "0") for unit in (60, 1)]
    hours = F.lpad(F.floor(seconds / 3600).cast("string"), 2, "0")
    return F.concat(utc_day(ts).cast("string"), F.lit("T"), F.concat_ws(":", hours, *parts), F.lit("+00:00"))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, rounded down."""
    return F.unix_seconds(ts)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def floor_to_seconds(ts: Column, seconds: int) -> Column:
    """Timestamp truncated to a multiple of ``seconds`` since the epoch (UTC)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(seconds)) * F.lit(seconds))


def json_object(pairs: Column) -> Column:
    """A JSON object of a ``map<string,string>``: members sorted by name, no spaces.

    Quotes and backslashes are escaped with a backslash and control characters
    below U+0020 become ``\\n``, ``\\r``, ``\\t`` or ``\\u00XX``; every other
    character stays as UTF-8.
    """
    ordered = F.map_from_entries(F.array_sort(F.map_entries(pairs)))
    text = F.to_json(ordered)
    # The JSON writer uses the short escapes \b and \f; spell them as \u00XX.
    # An escape starts after an even run of backslashes, so escaped backslashes stay.
    fixed = F.regexp_replace(text, r"(?<!\\)((?:\\\\)*)\\b", r"$1\\u0008")
    fixed = F.regexp_replace(fixed, r"(?<!\\)((?:\\\\)*)\\f", r"$1\\u000C")
    # Most documents hold neither escape; skip the regular expressions for them.
    needs_fix = F.contains(text, F.lit("\\b")) | F.contains(text, F.lit("\\f"))
    return F.when(needs_fix, fixed).otherwise(text)


# XML entity escapes for entry text: the five characters with special meaning.
XML_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")]


def xml_escape(text: Column) -> Column:
    out = text
    for raw, entity in XML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def crc32_text(text: Column) -> Column:
    """CRC-32 (IEEE 802.3, as zlib) of the UTF-8 bytes of ``text``; 0..4294967295."""
    return F.crc32(F.encode(text, "UTF-8"))


def little_endian_bytes(value32: Column) -> Column:
    """The low 32 bits of a bigint as four little-endian bytes."""
    parts = [
        F.lpad(F.hex(F.shiftright(value32, shift).bitwiseAND(F.lit(255))), 2, "0")
        for shift in (0, 8, 16, 24)
    ]
    return F.unhex(F.concat(*parts))


def strip_final_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")
