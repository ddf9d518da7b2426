"""Packing of token sequences as a cutting-stock problem.

Documents are cut into full sequences and one remainder each.  The remainders'
length histogram, in steps of ``STEP`` tokens, is the demand of a linear program
over patterns (what one sequence holds); column generation adds the pattern
that a knapsack over the dual prices finds, until none improves.  The rounded
patterns then name, for each length class, which ranks of its pieces go to which
sequence.  Only the histogram and the patterns, both bounded by the number of
classes, pass through the driver.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.tables import numbered, read_table, stored
from lendscope.llm.tokens import token_ids
from lendscope.llm.words import blocks

STEP = 8  # tokens per length class: at most STEP - 1 tokens of padding per piece
END_ID = 1

PIECES = "doc_id string, piece int, start long, length long, ids_crc32 long, doc_tokens long"


def _best_pattern(prices: np.ndarray, widths: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of widths within the capacity."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        fits = int(np.searchsorted(widths, room, side="right"))
        if fits:
            gains = value[room - widths[:fits]] + prices[:fits]
            best = int(gains.argmax())
            if gains[best] > value[room]:
                value[room], choice[room] = gains[best], best
    pattern, room = np.zeros(len(widths)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= widths[choice[room]]
    return float(value[capacity]), pattern


def cutting_plan(widths: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """``(times, pattern)`` pairs that hold the demand exactly; widths ascend and fit the capacity."""
    m = len(widths)
    if not m:
        return []
    patterns = np.diag((capacity // widths).astype(float))
    inverse = np.diag(1 / np.diag(patterns))
    times = inverse @ demand
    for _ in range(60 * m):
        value, new = _best_pattern(inverse.sum(axis=0), widths, capacity)
        if value <= 1 + 1e-7:
            break
        step = inverse @ new
        ratios = np.where(step > 1e-9, times / np.where(step > 1e-9, step, 1), np.inf)
        leaves = int(ratios.argmin())
        times = np.maximum(times - ratios[leaves] * step, 0)
        times[leaves] = ratios[leaves]
        patterns[:, leaves] = new
        pivot = inverse[leaves] / step[leaves]
        inverse -= np.outer(step, pivot)
        inverse[leaves] = pivot
    whole = np.floor(times + 1e-6)
    rest = demand - patterns @ whole
    while (rest < 0).any():  # a rounding error took one pattern too many
        over = int((patterns[int(rest.argmin())] * (whole > 0)).argmax())
        whole[over] -= 1
        rest += patterns[:, over]
    plan = [(int(n), patterns[:, j].astype(int)) for j, n in enumerate(whole) if n]
    while rest.any():  # what rounding left: widest first into the next sequence
        pattern, room = np.zeros(m, int), capacity
        for j in range(m - 1, -1, -1):
            pattern[j] = min(rest[j], room // widths[j])
            room -= pattern[j] * widths[j]
        n = int(min(rest[pattern > 0] // pattern[pattern > 0]))
        plan.append((n, pattern))
        rest -= n * pattern
    return plan


def token_pieces(docs: DataFrame, folder: str, length: int, end_id: int, short_first: bool = False) -> DataFrame:
    """Each document's token ids and ``end_id`` in pieces of ``length``, of which the last, or the first, may be shorter."""

    def cut(frames):
        for block in blocks(frames, "text", 2_000_000):
            out = []
            for doc_id, text in zip(block["doc_id"], block["text"]):
                ids = np.append(token_ids(text, folder), end_id).astype("<u4")
                ahead = -len(ids) % length if short_first else 0  # what the first piece lacks
                for number in range(-(-len(ids) // length)):
                    start = max(number * length - ahead, 0)
                    piece = ids[start : (number + 1) * length - ahead]
                    out.append((doc_id, number, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32", "doc_tokens"])

    # as text, large ids keep their digits beside null ones
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    return rows.mapInPandas(cut, PIECES).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def placed(ranked: DataFrame, histogram: list[tuple[int, int, int]], plan: list[tuple[int, np.ndarray]]) -> DataFrame:
    """``ranked`` with the ``sequence_id`` and ``offset`` that the plan gives each piece.

    ``histogram`` holds each ``width`` with its number of pieces and the first
    one's ``position``; ``plan`` says how many sequences hold how many pieces of each width.
    """
    rows, used, sequence = [], np.zeros(len(histogram), int), 0
    for times, pattern in plan:
        before = 0
        for j in np.flatnonzero(pattern):
            first = int(histogram[j][2] + used[j])
            rows.append((int(histogram[j][0]), first, first + times * int(pattern[j]), int(pattern[j]), sequence, before))
            used[j] += times * pattern[j]
            before += int(pattern[j])
        sequence += times
    runs = ranked.sparkSession.createDataFrame(rows, "width int, first long, past long, each int, sequence long, before int")
    here = (F.col("position") >= F.col("first")) & (F.col("position") < F.col("past"))
    turn = F.col("position") - F.col("first")
    found = ranked.join(F.broadcast(runs), "width").filter(here)
    found = found.withColumn("sequence_id", F.col("sequence") + F.floor(turn / F.col("each"))).withColumn(
        "_place", F.col("before") + turn % F.col("each")
    )
    earlier = Window.partitionBy("sequence_id").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    return found.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))


def ranked_by_width(pieces: DataFrame, purpose: str) -> tuple[DataFrame, list[tuple[int, int, int]]]:
    """The pieces with their ``position`` in the order of ``width``, and the histogram of widths."""
    ranked, _ = numbered(pieces, ["width", "doc_id", "start"], purpose)
    return ranked, sorted(ranked.groupBy("width").agg(F.count(F.lit(1)), F.min("position")).collect())


def pack(docs: DataFrame, tokenizer_dir: str, length: int = 2048) -> DataFrame:
    """One row per piece of each document, with its ``sequence_id`` and ``offset`` there.

    Every row of ``docs`` is packed by itself, so repeated rows give repeated
    pieces.  A null or empty text is the end token alone.  ``length`` is a
    multiple of ``STEP``.
    """
    pieces = token_pieces(docs, tokenizer_dir, length, END_ID).withColumn("width", F.ceil(F.col("length") / STEP).cast("int"))
    ranked, histogram = ranked_by_width(stored(pieces, "pack-pieces"), "pack-order")  # ranking reads its input twice
    widths, demand = (np.array([int(r[k]) for r in histogram], int) for k in (0, 1))
    out = placed(ranked, histogram, cutting_plan(widths, demand, length // STEP))
    return out.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens; the vocabulary
    folder defaults to ``TOKENIZER_DIR``."""
    return pack(read_table(spark, tables_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
