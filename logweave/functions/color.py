"""Display colours for keys: golden-ratio hue steps converted from HSV."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hue advance per new key (the golden-ratio conjugate) and the fixed
# saturation and value of every colour.
GOLDEN_RATIO_STEP = 0.618033988749895
SATURATION = 0.95
VALUE = 0.95


def _channel_hex(c: Column) -> Column:
    return F.lpad(F.hex(F.floor(F.lit(255.0) * c).cast("bigint")), 2, "0")


def hsv_hex(h: Column, s: float = SATURATION, v: float = VALUE) -> Column:
    """RRGGBB (upper-case hex) of an HSV colour, six-sector conversion, channels floored."""
    h6 = h * F.lit(6.0)
    i = F.floor(h6).cast("int")
    f = h6 - i
    sv, vv = F.lit(float(s)), F.lit(float(v))
    p = vv * (F.lit(1.0) - sv)
    q = vv * (F.lit(1.0) - sv * f)
    t = vv * (F.lit(1.0) - sv * (F.lit(1.0) - f))
    sector = F.pmod(i, F.lit(6))

    def pick(*values: Column) -> Column:
        expr = F.when(sector == 0, values[0])
        for idx, val in enumerate(values[1:], start=1):
            expr = expr.when(sector == idx, val)
        return expr

    r = pick(vv, q, p, p, t, vv)
    g = pick(t, vv, vv, q, p, p)
    b = pick(p, p, t, vv, vv, q)
    return F.concat(_channel_hex(r), _channel_hex(g), _channel_hex(b))


def golden_ratio_color(rank: Column, start_hue: float = 0.0) -> Column:
    """Colour of the ``rank``-th key (1-based): hue = frac(start + rank * step)."""
    x = F.lit(float(start_hue)) + rank.cast("double") * F.lit(GOLDEN_RATIO_STEP)
    return hsv_hex(x - F.floor(x))
