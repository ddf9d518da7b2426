"""Fixed-size sketches of a table's keys, to tell rows apart ahead of a join or grouping."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
TABLE_BITS = 1 << 24  # of the sketch that is a table: up to a 64th as many rows are broadcast


class Members:
    """Which of ``BITS`` places the rows of a table fall in.

    It drops most rows that a join would drop, before they are shuffled.  Its
    size is fixed: more rows make it less selective, never wrong.
    """

    def __init__(self, rows: DataFrame, place: Column):
        at = place.bitwiseAND(F.lit(BITS - 1))
        word = F.bit_or(F.expr("shiftleft(1L, CAST(at & 63 AS INT))")).alias("bits")
        found = rows.select(at.alias("at")).groupBy(F.shiftright("at", 6).alias("word")).agg(word).toArrow()
        bits = np.zeros(BITS // 64, np.int64)
        bits[found["word"].to_numpy()] = found["bits"].to_numpy()
        self.sent = rows.sparkSession.sparkContext.broadcast(bits)

    def __call__(self, place: np.ndarray) -> np.ndarray:
        at = place & (BITS - 1)
        return (self.sent.value[at >> 6] >> (at & 63)) & 1 == 1


def set_apart(rows: DataFrame, place: Column, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``place`` is not in ``wanted``, a table of one column; and all others, with some that are not in it either.

    Neither part is shuffled, so what follows need only move the second.
    """
    def word(at: str) -> Column:
        return F.shiftright(F.col(at).bitwiseAND(F.lit(TABLE_BITS - 1)), 6).alias("_word")

    bit = "shiftleft(1L, CAST(_at & 63 AS INT))"
    found = wanted.toDF("_at").groupBy(word("_at")).agg(F.bit_or(F.expr(bit)).alias("_bits"))
    met = rows.withColumn("_at", place).withColumn("_word", word("_at")).join(F.broadcast(found), "_word", "left")
    may_be_in = F.expr(f"coalesce(_bits & {bit}, 0L) != 0")
    return met.filter(~may_be_in).select(*rows.columns), met.filter(may_be_in).select(*rows.columns)
