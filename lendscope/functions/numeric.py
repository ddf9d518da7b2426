"""Rounding and guarded arithmetic.

Money and contract rates are decimals, so sums do not depend on partition
order.  Ratios are computed on decimals where the inputs are decimals and
rounded half away from zero on that exact value (Spark's ``round`` uses
HALF_UP on decimals, which is away from zero for both signs); only then are
they turned into doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dec(value) -> Column:
    """A decimal literal from its text, so no binary rounding creeps in."""
    return F.lit(str(value)).cast("decimal(20,6)")


def ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places``, as a double.

    Both sides are widened to decimal(24,4) so the quotient keeps 14 decimal
    places before the single rounding step; a double round trip would move
    values that sit next to a rounding tie.  NULL when ``den`` is zero.
    """
    q = F.try_divide(num.cast("decimal(24,4)"), F.nullif(den, F.lit(0)).cast("decimal(24,4)"))
    return F.round(q, places).cast("double")
