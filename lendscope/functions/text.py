"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end of a text (line breaks included;
# ``trim`` alone removes only the space character).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    return F.regexp_replace(col, _EDGE_SPACE, "")


def norm_label(col: Column) -> Column:
    """Category text compared without case or surrounding blanks."""
    return F.lower(strip_ws(col))
