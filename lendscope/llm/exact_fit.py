"""Packing of whole documents by exact complements.

The lengths' histogram is an index: which single length, sum of two or sum of
three lengths is at hand.  From the longest piece down, each is joined with the
one, two or three pieces that fill its sequence to the last token, as often as
their counts allow.  What has no complement is packed by best fit, and a gap that
can be filled exactly on the way is.  Only the histogram and the plan pass through
the driver; both are bounded by the sequence length.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.packing import placed, ranked_by_width, token_pieces
from lendscope.llm.tables import read_table, stored

END_ID = 2


class Stock:
    """How many pieces of each length are left, with an index of the sums of two."""

    def __init__(self, widths: np.ndarray, counts: np.ndarray, capacity: int):
        self.left = np.zeros(capacity + 1, np.int64)
        self.left[widths] = counts
        self._index()

    def _index(self) -> None:
        at_hand = (self.left > 0).astype(np.float32)
        self.longest = int(np.flatnonzero(self.left)[-1]) if at_hand.any() else 0
        self.is_pair = np.convolve(at_hand, at_hand)[: len(at_hand)] > 0

    def pair(self, gap: int) -> list[int]:
        """Two lengths at hand that add up to ``gap``, as unequal as possible."""
        if gap >= len(self.left) or gap < 2 or not self.is_pair[gap]:
            return []
        longer = np.arange(min(gap - 1, self.longest), (gap - 1) // 2, -1)
        needed = np.where(longer * 2 == gap, 2, 1)
        fits = np.flatnonzero((self.left[longer] >= needed) & (self.left[gap - longer] >= needed))
        return [int(longer[fits[0]]), gap - int(longer[fits[0]])] if len(fits) else []

    def complement(self, gap: int) -> list[int]:
        """One, two or three lengths at hand that add up to ``gap``, the fewest and then the longest first."""
        if self.left[gap]:
            return [gap]
        if gap > 3 * self.longest:
            return []
        if found := self.pair(gap):
            return found
        first = np.arange(min(gap - 2, self.longest), (gap - 1) // 3, -1)
        for length in first[(self.left[first] > 0) & self.is_pair[gap - first]].tolist():
            self.left[length] -= 1
            found = self.pair(gap - length)
            self.left[length] += 1
            if found:
                return [length, *found]
        return []

    def take(self, lengths: list[int]) -> tuple[int, np.ndarray]:
        """Take as many sequences of these lengths as there are, and say how many."""
        pattern = np.bincount(lengths, minlength=len(self.left))
        used = pattern > 0
        times = int((self.left[used] // pattern[used]).min())
        self.left -= times * pattern
        if not self.left[used].all():
            self._index()
        return times, pattern


def fitting_plan(widths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """``(times, pattern)`` pairs that hold all pieces; a pattern counts the pieces of each of ``widths``."""
    stock, plan = Stock(widths, counts, capacity), []
    for length in widths[::-1].tolist():
        while stock.left[length]:
            stock.left[length] -= 1
            rest = stock.complement(capacity - length) if length < capacity else []
            stock.left[length] += 1
            if not rest and length < capacity:
                break
            plan.append(stock.take([length, *rest]))
    while stock.longest:
        held = [stock.longest]
        stock.left[held[0]] -= 1
        while gap := capacity - sum(held):
            more = stock.complement(gap)
            if not more:
                fits = np.flatnonzero(stock.left[: gap + 1])
                if not len(fits):
                    break
                more = [int(fits[-1])]
            held += more
            np.subtract.at(stock.left, more, 1)
        np.add.at(stock.left, held, 1)
        plan.append(stock.take(held))
    return [(times, pattern[widths]) for times, pattern in plan]


def pack_whole(docs: DataFrame, tokenizer_dir: str, length: int = 1024) -> DataFrame:
    """One row per piece of each document, with its ``sequence_id`` and ``offset`` there.

    Only documents of more than ``length`` tokens are cut, and all their pieces
    but the first fill a sequence.  A null or empty text is the end token alone.
    Every row of ``docs`` is packed by itself, so repeated rows give repeated pieces.
    """
    pieces = token_pieces(docs, tokenizer_dir, length, END_ID, short_first=True)
    pieces = stored(pieces.withColumn("width", F.col("length").cast("int")), "fit-pieces")
    ranked, histogram = ranked_by_width(pieces, "fit-order")
    widths, counts = (np.array([r[k] for r in histogram], np.int64) for k in (0, 1))
    out = placed(ranked, histogram, fitting_plan(widths, counts, length))
    return out.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def whole_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, whole where they
    fit; the vocabulary folder defaults to ``TOKENIZER_DIR``."""
    return pack_whole(read_table(spark, tables_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
