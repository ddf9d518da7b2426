"""Removal of passages that many texts share, by chunks of lines with content-defined bounds.

Every line starts a chunk and ends one, each just long enough to be removed, so
the lines of a chunk alone decide its bounds and a passage is cut alike wherever
it stands in a text.  The chunks overlap and reach both ends of any passage of
their least size.  Chunks whose hash turns up more than once are compared byte by
byte, and the lines of all but the first of equal ones go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.members import Members
from lendscope.llm.tables import read_table, stored
from lendscope.llm.words import blocks, mixed, utf8

LONG_LINE = 25  # words of a line that may be removed by itself
LEAST_WORDS = 20  # of several lines that may be removed
BLOCK_CHARS = 2_000_000

_CHUNKS = "hash long, doc_id long, start int, lines int, content binary"
_STEP = 0x9E3779B97F4A7C15  # odd, so that it has an inverse
_BACK = pow(_STEP, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)], dtype=np.uint64)


def chunks(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, first lines and numbers of lines of all chunks of a text.

    Chunks start and end with a line that has words, so a line lies in a bounded number of them.
    """
    words = np.array([len(line.split()) for line in lines])
    at = np.flatnonzero(words)  # the lines with words
    n, words = len(at), words[at]
    before, place = np.r_[0, np.cumsum(words)], np.arange(n)
    alone = words >= LONG_LINE
    end = np.where(alone, place, np.maximum(np.searchsorted(before, before[:-1] + LEAST_WORDS) - 1, place + 1))
    start = np.where(alone, place, np.minimum(np.searchsorted(before, before[1:] - LEAST_WORDS, "right") - 1, place - 1))
    from_line, to_line = end < n, (start >= 0) & ~alone
    spans = np.r_[place[from_line] * n + end[from_line], start[to_line] * n + place[to_line]]
    spans = np.unique(spans) if to_line.any() else spans
    if not len(spans):
        return np.zeros(0, np.int64), spans, spans
    first, last = at[spans // n], at[spans % n]
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines))
    summed = np.r_[np.uint64(0), np.cumsum(codes * _powers(_STEP, len(lines) - 1), dtype=np.uint64)]
    hashes = mixed((summed[last + 1] - summed[first]) * _powers(_BACK, len(lines) - 1)[first])
    return hashes.view(np.int64), first, last - first + 1


def _chunk_table(docs: DataFrame, wanted: Members | None = None) -> DataFrame:
    """All chunks without their content, or with it those whose hash may be ``wanted``."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(frames, "text", BLOCK_CHARS):
            out = []
            for doc_id, text in zip(block["doc_id"], block["text"]):
                lines = utf8(text).split(b"\n")
                found = chunks(lines)
                if wanted is not None:
                    found = [x[wanted(found[0])] for x in found]
                for code, start, n in zip(*(x.tolist() for x in found)):
                    out.append((code, doc_id, start, n, None if wanted is None else b"\n".join(lines[start : start + n])))
            yield pd.DataFrame(out, columns=["hash", "doc_id", "start", "lines", "content"])

    return docs.select("doc_id", "text").mapInPandas(cut, _CHUNKS)


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """Every chunk that equals an earlier one (by id, then line): ``doc_id``, ``start``, ``lines`` and ``first_id``.

    A chunk that overlaps the first of its equals is part of it and stays.
    """
    hashes = stored(_chunk_table(docs).groupBy("hash").count().filter("count > 1").select("hash"), "chunk-hashes")
    suspects = _chunk_table(docs, Members(hashes, F.col("hash"))).join(hashes, "hash", "left_semi")
    suspects = stored(suspects, "chunk-contents")
    place = F.struct("doc_id", "start")
    first = suspects.groupBy("hash", "content").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    first = stored(first.filter("n > 1").drop("n"), "chunk-firsts")
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("start") < F.col("first.start") + F.col("lines"))
    return suspects.join(first, ["hash", "content"]).filter(~is_first).select(
        "doc_id", "start", "lines", F.col("first.doc_id").alias("first_id")
    )


def _enclosed(stays: np.ndarray, worded: np.ndarray) -> np.ndarray:
    """Which lines have a removed line as the nearest one with words on both sides."""
    at = np.flatnonzero(worded)
    gone = np.r_[False, ~stays[at], False]
    earlier = np.searchsorted(at, np.arange(len(stays)))
    return gone[earlier] & gone[earlier + 1]


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``text`` left, ``n_lines`` before, ``n_removed`` of them, and ``copied_from``,
    the ids of the first texts with the removed passages.

    Blank lines between removed ones go with them.  A null text stays null and has no lines.  Rows repeated under one id count
    as one text, each shortened alike.
    """
    spans = repeated_chunks(docs).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "lines")).alias("spans"), F.sort_array(F.collect_set("first_id")).alias("copied_from")
    )

    def shorten(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(frames, "text", BLOCK_CHARS):
            out = []
            for doc_id, text, spans, origin in block.itertuples(index=False):
                lines = [] if text is None else text.split("\n")
                stays = np.ones(len(lines), bool)
                for span in spans if spans is not None else ():
                    stays[span["start"] : span["start"] + span["lines"]] = False
                if not stays.all():
                    worded = np.array([bool(utf8(line).split()) for line in lines])
                    stays &= worded | ~_enclosed(stays, worded)
                left = None if text is None else "\n".join(line for line, s in zip(lines, stays) if s)
                out.append((doc_id, left, len(lines), int((~stays).sum()), [] if origin is None else origin))
            yield pd.DataFrame(out, columns=["doc_id", "text", "n_lines", "n_removed", "copied_from"])

    spans = stored(spans, "chunk-spans")
    has_spans = Members(spans, F.xxhash64("doc_id"))

    @F.pandas_udf("boolean")
    def may_change(place: pd.Series) -> pd.Series:
        return pd.Series(has_spans(place.to_numpy()))

    # only texts that may lose lines meet their spans in a shuffle
    texts, changes = docs.select("doc_id", "text"), may_change(F.xxhash64("doc_id"))
    changed = texts.filter(changes).join(spans, "doc_id", "left").mapInPandas(
        shorten, "doc_id long, text string, n_lines long, n_removed long, copied_from array<long>"
    )
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n")))
    same = texts.filter(~changes).select(
        F.col("doc_id").cast("long"), "text", F.coalesce(breaks + 1, F.lit(0)).cast("long").alias("n_lines"),
        F.lit(0).cast("long").alias("n_removed"), F.array().cast("array<long>").alias("copied_from"),
    )
    return changed.unionByName(same)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one has."""
    return without_repeats(read_table(spark, tables_dir, "documents"))
