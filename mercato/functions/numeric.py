"""Exact decimal arithmetic on columns.

Spark's decimal division keeps at most 38 digits and, for wide operands, cuts
the scale of the quotient to 6-8 places before a later ``round`` sees it. A
quotient that lies just below a rounding tie can then be rounded twice and
come out one unit high in the last place. ``ratio_round`` rounds a ratio in
one exact step with integral division (``div``), which never loses digits.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_round(numerator: Column, denominator: Column, places: int, precision: int = 28) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``.

    Exact for decimal or integral operands: the whole part is the quotient
    without its remainder, the fraction ``(2 * 10^places * (|n| % d) + d) div (2 * d)``, and the sign
    of ``n`` is put back. (``div`` gives a BIGINT, which holds the fraction but
    not a large ratio in units of the last place.) NULL when either side is NULL or the denominator is not positive.
    The result type is ``decimal(precision, places)``.
    """
    factor = 10**places
    usable = F.when(denominator > 0, denominator)
    remainder = F.abs(numerator) % usable
    whole = (F.abs(numerator) - remainder) / usable
    fraction = F.call_function("div", remainder * F.lit(2 * factor) + usable, usable * F.lit(2))
    parts = fraction.cast("decimal(20,0)") / F.lit(factor).cast(f"decimal({places + 1},0)")
    magnitude = whole.cast(f"decimal({precision},{places})") + parts.cast(f"decimal({places + 2},{places})")
    return F.when(numerator < 0, -magnitude).otherwise(magnitude).cast(f"decimal({precision},{places})")


def hours_between(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` rounded half away from zero to 2 places.

    Negative when ``end`` precedes ``start``; NULL if either is NULL. Counted in whole
    hundredths of an hour, of 36,000,000 microseconds each.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    hundredths = F.call_function("div", F.abs(micros) + F.lit(18_000_000), F.lit(36_000_000)) * F.sign(micros).cast("bigint")
    return (hundredths.cast("decimal(12,0)") * F.lit(Decimal("0.01"))).cast("decimal(12,2)")
