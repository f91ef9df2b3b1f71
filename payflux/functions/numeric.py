"""Exact arithmetic helpers.

Reports round ratios such as ``settled / total`` or ``sum / count`` to a
fixed number of decimals. Dividing first and rounding afterwards can land
on a false tie (the quotient is itself rounded), so these helpers work on
integer numerators and denominators and decide the last digit from the
exact remainder. Everything stays a built-in expression.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_D0 = "decimal(38,0)"


def round_ratio(num: Column, den: Column, scale: int, mode: str = "half_up",
                precision: int = 38) -> Column:
    """``num / den`` rounded to ``scale`` decimals, exactly.

    ``num`` and ``den`` are integral (long or decimal with scale 0).
    ``mode`` is ``half_up`` (ties away from zero) or ``half_even``.
    Returns ``decimal(precision, scale)``; NULL when ``den`` is 0 or NULL.

    With ``a = |num| * 10**scale`` and ``b = |den|``, rounding half up is
    ``(2a + b) div 2b``; a tie is ``(2a + b) mod 2b == 0``, which half-even
    rounding moves back to the even neighbour.
    """
    n = num.cast(_D0)
    d = F.when(den != 0, den).cast(_D0)
    negative = (n < 0) != (d < 0)
    a = F.abs(n) * F.lit(10 ** scale).cast(_D0)
    b = F.abs(d)
    x = a * 2 + b
    y = b * 2
    q = F.call_function("div", x, y)
    if mode == "half_even":
        q = F.when(((x % y) == 0) & ((q % 2) == 1), q - 1).otherwise(q)
    elif mode != "half_up":
        raise ValueError(f"unknown rounding mode {mode!r}")
    signed = F.when(negative, -q).otherwise(q).cast(_D0)
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale else F.lit(1).cast(_D0)
    return (signed * unit).cast(f"decimal({precision},{scale})")


def unscaled(amount: Column, scale: int = 2) -> Column:
    """A decimal of the given scale as an integral decimal(38,0)."""
    return (amount * F.lit(10 ** scale)).cast(_D0)


def micros_to_seconds(micros: Column, precision: int = 28) -> Column:
    """Whole microseconds as exact seconds, ``decimal(precision, 6)``."""
    return (micros.cast(_D0) * F.lit(Decimal("0.000001"))).cast(f"decimal({precision},6)")
