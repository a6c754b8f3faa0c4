"""Numeric column functions: strict int32 casts, size-suffixed integers, ``$(// a b)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_TEXT = r"^\s*[+-]?[0-9]+\z"


def strict_int32(text: Column) -> Column:
    """Cast text to int32: optional leading white space, optional sign, digits only.

    Anything else, including '' and values outside -2147483648..2147483647, is NULL.
    """
    digits = F.regexp_replace(text, r"^\s+", "")
    return F.when(text.rlike(INT32_TEXT), digits.try_cast("int"))


def strict_long(text: Column) -> Column:
    """Digits with an optional '-' read as bigint, NULL otherwise or on overflow."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))


# Size suffixes accepted by the division function: decimal and binary multiples.
SIZE_SUFFIXES = {
    "": 1,
    "k": 1000,
    "M": 1000**2,
    "G": 1000**3,
    "Ki": 1024,
    "Mi": 1024**2,
    "Gi": 1024**3,
}

SIZED_TEXT = r"([+-]?[0-9]+)(k|M|G|Ki|Mi|Gi)?"
_SIZED = rf"^{SIZED_TEXT}\z"


def sized_integer(text: Column) -> Column:
    """Parse ``[sign]digits[k|M|G|Ki|Mi|Gi]`` into a bigint; NULL when malformed or out of range."""
    number = F.regexp_extract(text, _SIZED, 1).try_cast("bigint")
    suffix = F.regexp_extract(text, _SIZED, 2)
    factor = F.lit(1).cast("bigint")
    for name, mult in SIZE_SUFFIXES.items():
        if name:
            factor = F.when(suffix == F.lit(name), F.lit(mult).cast("bigint")).otherwise(factor)
    return F.when(text.rlike(_SIZED), F.try_multiply(number, factor))


_SPLITTER = 134217729.0  # 2^27 + 1, splits a double into two 26-bit halves


def six_decimals(value: Column, negative: Column) -> Column:
    """A double printed with six decimals like C's ``%f``: its exact value, ties to even.

    The fraction times a million is a double and an exact remainder, so the side
    of a rounding boundary that the value lies on is always known.
    """
    size = F.abs(value)
    whole = F.floor(size)
    fraction = size - whole.cast("double")
    scaled = fraction * F.lit(1e6)
    wide = fraction * F.lit(_SPLITTER)
    high = wide - (wide - fraction)
    remainder = (high * F.lit(1e6) - scaled) + (fraction - high) * F.lit(1e6)
    micros = F.floor(scaled)
    beyond_half = (scaled - micros.cast("double") - F.lit(0.5)) + remainder
    rounded = micros + F.when(beyond_half > 0, 1).when(beyond_half == 0, F.pmod(micros, F.lit(2))).otherwise(0)
    carry = F.when(rounded == 1_000_000, 1).otherwise(0)
    # 2^63, the one quotient of two bigints that is no bigint itself.
    digits = F.when(size == F.lit(2.0**63), F.lit(str(2**63))).otherwise((whole + carry).cast("string"))
    return F.concat(
        F.when(negative, F.lit("-")).otherwise(F.lit("")), digits, F.lit("."),
        F.lpad(F.pmod(rounded, F.lit(1_000_000)).cast("string"), 6, "0"),
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it; else the expression would multiply."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def float_divide(a_text: Column, b_text: Column) -> Column:
    """``$(// a b)``: both arguments as sized integers, double quotient with six decimals.

    Malformed input or a zero divisor gives the text 'NaN'.
    """
    operands = F.struct(_let(a_text, sized_integer).alias("a"), _let(b_text, sized_integer).alias("b"))

    def divide(x: Column) -> Column:
        quotient = F.try_divide(x["a"].cast("double"), x["b"].cast("double"))
        return _let(quotient, lambda q: six_decimals(q, (x["a"] < 0) != (x["b"] < 0)))

    return F.coalesce(_let(operands, divide), F.lit("NaN"))


def with_float_divide(df, a_text: Column, b_text: Column, name: str):
    """Add ``name`` = ``$(// a b)``, with the operands and the quotient as columns on the way, so each is computed once."""
    read = df.withColumns({"_a": sized_integer(a_text), "_b": sized_integer(b_text)})
    divided = read.withColumn("_q", F.try_divide(F.col("_a").cast("double"), F.col("_b").cast("double")))
    text = six_decimals(F.col("_q"), (F.col("_a") < 0) != (F.col("_b") < 0))
    return divided.withColumn(name, F.coalesce(text, F.lit("NaN"))).drop("_a", "_b", "_q")
