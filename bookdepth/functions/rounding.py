"""Rounding of a double's exact binary value to a fixed number of decimals, ties away from zero.

Spark's ``round`` and Java's formatter round the shortest decimal text of a
double (2.675 rounds up), while a browser's ``toFixed`` rounds the exact
binary value (2.675 is 2.67499999... and rounds down). To decide exactly,
``x * 10^n`` is formed as an unevaluated sum ``p + e`` of two doubles with
Dekker's product, and the side of the tie is read from the sign of
``(frac(p) - 0.5) + e``, which double arithmetic gets right. Everything stays
in built-in column arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = float((1 << 27) + 1)


def _split(a: Column) -> tuple[Column, Column]:
    t = a * _SPLIT
    hi = t - (t - a)
    return hi, a - hi


def scaled_units(x: Column, places: int) -> Column:
    """``round_half_away(x * 10^places)`` on the exact value of ``x``, as a long.

    Null for NaN or infinities (callers render those separately).
    """
    scale = float(10 ** places)
    a = F.abs(x)
    p = a * scale
    ah, al = _split(a)
    bh, bl = _split(F.lit(scale))
    e = ((ah * bh - p) + ah * bl + al * bh) + al * bl
    fl = F.floor(p)
    frac_minus_half = (p - fl) - 0.5
    side = frac_minus_half + e
    units = F.when(side >= 0, fl + 1).otherwise(fl).cast("long")
    finite = ~F.isnan(x) & (a != float("inf"))
    return F.when(finite, units)


def fixed_exact(x: Column, places: int) -> Column:
    """Text of ``x`` with ``places`` decimals, rounded on its exact binary value.

    ``NaN``, ``Infinity`` and ``-Infinity`` print as such; a negative value
    keeps its sign even when it rounds to zero, while negative zero prints
    without one.
    """
    scale = 10 ** places
    # The whole part and the rest of a double are exact, so only the rest needs rounding and the
    # scaled value never outgrows a long.
    finite = ~F.isnan(x) & (F.abs(x) < 9e18)
    size = F.when(finite, F.abs(x)).otherwise(F.lit(0.0))
    whole = F.floor(size)
    units = scaled_units(size - whole, places)
    body = (whole + F.when(units == scale, 1).otherwise(0)).cast("string")
    if places:
        body = F.concat(body, F.lit("."), F.lpad(F.pmod(units, F.lit(scale)).cast("string"), places, "0"))
    body = F.when(finite, body).otherwise(F.format_string(f"%.{places}f", F.abs(x)))
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    return (F.when(F.isnan(x), F.lit("NaN"))
            .when(x == float("inf"), F.lit("Infinity"))
            .when(x == float("-inf"), F.lit("-Infinity"))
            .otherwise(F.concat(sign, body)))


def round_exact(x: Column, places: int) -> Column:
    """The double nearest to ``x`` rounded at ``places`` decimals on its exact value."""
    small = F.abs(x) < float(2 ** 52 // 10 ** places)  # above, doubles have no digits to round away
    units = scaled_units(F.when(small, x), places)
    value = units.cast("double") / float(10 ** places)
    return (F.when(F.isnan(x) | ~small, x)
            .otherwise(F.when(x < 0, -value).otherwise(value)))
