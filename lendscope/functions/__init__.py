"""Column helpers: rounding, guarded arithmetic, dates, text and JSON."""
from lendscope.functions.numeric import dec, ratio

__all__ = ["dec", "ratio"]
