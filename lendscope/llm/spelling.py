"""Spelling variants: words one edit apart, found through asymmetric chunks.

A word is cut into two disjoint chunks.  One inserted, deleted or replaced
character leaves one of them whole, and in the other word that chunk stands at
the same place or one further.  So the shorter word gives its two chunks, the other
word the grams at the places where they may stand, and words that share one are
compared.

A chunk such as a common ending brings thousands of words together.  Where that
happens, the part outside the chunk is cut in two in the same way, and the words
must share one of these chunks as well.  This is repeated until a group is small or the part
that may differ is a single character, so no pair is lost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.tables import stored
from lendscope.llm.words import ASCII_LOWER, blocks

LEAST_CHARS, LEAST_COUNT = 6, 5
CLEAR_MAJORITY = 5  # times as frequent as its variant, a word is the variant's usual form
GROUP = 60  # words that share chunks and are compared with each other
HELD = 300_000  # distinct words that a task counts before it hands them on

# letters of ISO 8859-1: everything else separates words, A-Z become a-z
_LETTERS = bytes(b if chr(b) in "abcdefghijklmnopqrstuvwxyz" or b >= 0xC0 else 32 for b in ASCII_LOWER)


def letters(text: str | None) -> bytes:
    """The text with one byte per character: letters A-Z, a-z and U+00C0 to U+00FF, A-Z lower-cased, and spaces for the rest."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words long and frequent enough."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = Counter()

        def handed_on() -> pd.DataFrame:
            out = pd.DataFrame({"word": [w.decode("latin-1") for w in held], "n": np.fromiter(held.values(), np.int64, len(held))})
            held.clear()
            return out

        for block in blocks(frames, "text", 2_000_000):
            for text in block["text"]:
                held.update([w for w in letters(text).split() if len(w) >= LEAST_CHARS])
            if len(held) > HELD:
                yield handed_on()
        if held:
            yield handed_on()

    counted = docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return stored(counted.filter(F.col("n") >= LEAST_COUNT), "spelling-words")


def _shared(word: Column, length: Column, low: Column, high: Column) -> Column:
    """What a word must share if it differs only between ``low`` and ``high`` from one of ``length`` characters.

    In a word that is one character longer, all that follows stands one further.
    """
    further = F.length(word) - length
    kept = F.concat(F.substring(word, F.lit(1), low), F.lit(" "), F.substring(word, high + further + 1, length))
    return F.xxhash64(length, low, high, kept)


def _parts(words: DataFrame, low: Column, high: Column) -> DataFrame:
    """``words`` once for each half of the part from ``low`` to ``high`` that may differ, with the key of the rest."""
    middle = F.floor((low + high) / 2).cast("int")
    halves = F.array(F.struct(low.alias("low"), middle.alias("high")), F.struct(middle.alias("low"), high.alias("high")))
    rows = words.withColumn("half", F.explode(halves)).withColumns({"low": F.col("half.low"), "high": F.col("half.high")})
    key = _shared(F.col("word"), F.col("length"), F.col("low"), F.col("high"))
    return rows.withColumn("key", key).select("word", "n", "length", "low", "high", "key")


def _groups(words: DataFrame) -> DataFrame:
    """Rows of words by ``key``, such that words one edit apart share one and few others do."""
    lengths = F.array(F.length("word"), F.length("word") - 1)  # of the word itself, or of a shorter one it is held against
    sides = words.withColumn("length", F.explode(lengths))
    waiting, ready = stored(_parts(sides, F.lit(0), F.col("length")), "spelling-chunks"), []
    while True:
        can_split = F.col("high") - F.col("low") > 1
        large = waiting.filter(can_split).groupBy("key").count().filter(F.col("count") > GROUP).select("key")
        large = stored(large, "spelling-large")
        if large.isEmpty():
            break
        ready.append(waiting.join(large, "key", "left_anti"))
        split = waiting.join(large, "key", "left_semi")
        waiting = stored(_parts(split.select("word", "n", "length", "low", "high"), F.col("low"), F.col("high")), "spelling-chunks")
    for rows in ready:
        waiting = waiting.unionByName(rows)
    return waiting


def near_pairs(words: DataFrame) -> DataFrame:
    """Every pair of ``words`` one edit apart, both ways: ``word``, ``n``, ``near``, ``near_n``."""
    rows = _groups(words).select("word", "n", "length", "key")
    own = rows.filter(F.length("word") == F.col("length")).drop("length")
    other = rows.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "length", "key")
    once = (F.length("near") > F.col("length")) | (F.col("word") < F.col("near"))
    met = own.join(other, "key").filter(once & (F.levenshtein("word", "near", 1) == 1))
    pairs = stored(met.select("word", "n", "near", "near_n").distinct(), "spelling-pairs")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and its ``root``, the last of the chain of ``form``; every step at least multiplies the frequency."""
    ways = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = ways.select(F.col("word").alias("_via"), F.col("root").alias("_far"))
        joined = ways.join(further, F.col("root") == F.col("_via"), "left")
        ways = stored(joined.select("word", F.coalesce("_far", "root").alias("root"), F.col("_far").isNotNull().alias("moved")), "spelling-roots")
        if ways.filter("moved").isEmpty():
            return ways.select("word", "root")
        ways = ways.select("word", "root")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of all texts with their usual forms.

    One row per word of at least ``LEAST_CHARS`` characters and ``LEAST_COUNT``
    occurrences ``n``.  ``n_near`` words are one edit away.  ``form`` is the most
    frequent of these, the first in code-point order of equal ones, if it is
    ``CLEAR_MAJORITY`` times as frequent as the word, else null; ``form_n`` is its
    count.  ``root`` is where following the forms ends, the word itself without
    one.  Null and empty texts have no words; repeated rows count again.
    """
    words = word_counts(docs)
    near = near_pairs(words).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    clear = -F.col("best.less") >= CLEAR_MAJORITY * F.col("n")
    near = stored(near.select("word", "n_near", F.when(clear, F.col("best.near")).alias("form"), F.when(clear, -F.col("best.less")).alias("form_n")), "spelling-near")
    roots = _roots(near.filter("form IS NOT NULL"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
