"""Language of whole texts, as a mixture of languages.

Training counts hashed character n-grams per language.  A text is then taken as
drawn from a mixture: expectation-maximisation estimates each language's share
of it from the n-gram likelihoods, and languages leave the mixture, smallest
share first, for as long as the penalised likelihood improves.  The language
with the largest remaining share is the text's language, that share the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lendscope.llm.tables import read_table, stored
from lendscope.llm.words import blocks

GRAM = 3  # characters
BUCKETS = 1 << 15  # hashed n-grams; the model holds this many numbers per language
MOST_LANGUAGES = 500  # bounds the model; more labels than this are an error
ROUNDS = 12
BLOCK_CHARS = 1_000_000
UNKNOWN = "und"
_LETTER_CODES = 0x250  # of the characters up to here, only letters join n-grams


def _plain_letters() -> np.ndarray:
    """Code points below ``_LETTER_CODES`` as themselves when a letter, else as a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(_LETTER_CODES)], np.uint32)


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the lower-cased texts, and the text each belongs to.

    Runs of other characters than letters count as one space, n-grams do not
    span texts, and a text has the space before and after it.
    """
    lowered = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    low = codes < _LETTER_CODES
    codes = np.where(low, _plain_letters()[np.where(low, codes, 0)], codes)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32) | (owner[1:] != owner[:-1])
    codes, owner = codes[keep], owner[keep]
    if len(codes) < GRAM:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    mixed = np.zeros(len(codes) - GRAM + 1, np.uint64)
    for k in range(GRAM):
        mixed = mixed * np.uint64(0x100000001B3) + codes[k : k + len(mixed)]
    mixed ^= mixed >> np.uint64(21)
    same = owner[: len(mixed)] == owner[GRAM - 1 :]
    return (mixed[same] % np.uint64(BUCKETS)).astype(np.int64), owner[: len(mixed)][same]


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their n-gram log-likelihoods, from all rows of ``text`` and ``lang``.

    Rows without a text or a language teach nothing; without any labelled row
    there are no languages.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for block in blocks(frames, "text", BLOCK_CHARS):
            for lang, rows in block.groupby("lang"):
                found = np.bincount(grams(rows["text"].tolist())[0], minlength=BUCKETS)
                totals[lang] = totals.get(lang, 0) + found
        for lang, n in totals.items():
            seen = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": n[seen]})

    rows = labelled.select("text", "lang").dropna()
    counted = rows.mapInPandas(count, "lang string, bucket int, n long")
    table = stored(counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")), "language-grams")
    langs = sorted(r[0] for r in table.select("lang").distinct().limit(MOST_LANGUAGES + 1).collect())
    if len(langs) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages in the labels")
    counts = np.full((BUCKETS, len(langs)), 0.5)
    for k, lang in enumerate(langs):
        own = table.filter(F.col("lang") == lang).select("bucket", "n").toPandas()
        counts[own["bucket"], k] += own["n"]
    return langs, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def _shares(likely: np.ndarray, n: np.ndarray, starts: np.ndarray, which: np.ndarray, share: np.ndarray) -> tuple:
    """Expectation-maximisation from ``share``: each text's shares of the
    languages allowed to it, and its log-likelihood under them."""
    total = np.add.reduceat(n, starts)
    fit = None
    for _ in range(ROUNDS):
        part = likely * share[which]
        fit = part.sum(axis=1)
        part *= (n / fit)[:, None]
        share = np.add.reduceat(part, starts, axis=0) / total[:, None]
    return share, np.add.reduceat(n * np.log(fit), starts)


def mixtures(texts: list[str], likelihoods: np.ndarray) -> np.ndarray:
    """Share of each language in each text; rows of zeros where a text has no n-gram."""
    out = np.zeros((len(texts), likelihoods.shape[1]), np.float32)
    bucket, owner = grams(texts)
    if not len(bucket) or not likelihoods.shape[1]:
        return out
    pairs, n = np.unique(owner * BUCKETS + bucket, return_counts=True)
    owner, bucket, n = pairs // BUCKETS, pairs % BUCKETS, n.astype(np.float32)
    starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    which = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(owner)]))
    likely = likelihoods[bucket]
    likely = np.exp(likely - likely.max(axis=1, keepdims=True))  # the texts' own constant drops out of comparisons
    langs = likelihoods.shape[1]
    share, fit = _shares(likely, n, starts, which, np.full((len(starts), langs), 1 / langs, np.float32))
    price = 0.5 * np.log(np.add.reduceat(n, starts)) + 2  # of one more language in the mixture
    open_texts = np.arange(len(starts))
    while len(open_texts):
        held = np.where(share[open_texts] > 0, share[open_texts], np.inf)
        more = (share[open_texts] > 0).sum(axis=1) > 1
        open_texts, least = open_texts[more], held[more].argmin(axis=1)
        if not len(open_texts):
            break
        less = share[open_texts].copy()
        less[np.arange(len(less)), least] = 0
        less = np.maximum(less, 1e-6 * (less > 0))
        less /= less.sum(axis=1, keepdims=True)
        chosen = np.zeros(len(starts), bool)
        chosen[open_texts] = True
        rows = chosen[which]
        own = which[rows]
        first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        place = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(own)]))
        tried, tried_fit = _shares(np.maximum(likely[rows], 1e-30), n[rows], first, place, less)
        better = fit[open_texts] - tried_fit < price[open_texts]
        share[open_texts[better]] = np.where(less[better] > 0, np.maximum(tried[better], 1e-9), 0)
        fit[open_texts[better]] = tried_fit[better]
        open_texts = open_texts[better]
    out[owner[starts]] = share
    return out


def language_of(spark: SparkSession, model: tuple[list[str], np.ndarray]):
    """A function of a text column: its ``lang_pred`` and ``score``.

    A null text, one without a letter, and any text under a model without
    languages are ``und`` with score 0.
    """
    langs, likelihoods = model
    shared = spark.sparkContext.broadcast(likelihoods)  # at most BUCKETS x MOST_LANGUAGES numbers
    names = np.array([*langs, UNKNOWN], object)

    @pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = []
        for block in blocks([texts.to_frame("text")], "text", BLOCK_CHARS):
            own = [t or "" for t in block["text"]]
            share = mixtures(own, shared.value) if langs else np.zeros((len(own), 1), np.float32)
            worded = np.array([any(map(str.isalpha, t)) for t in own]) & (share.max(axis=1) > 0)
            best = np.where(worded, share.argmax(axis=1), len(langs))
            score = np.where(worded, np.clip(share.max(axis=1), 0, 1), 0).astype(float)
            found.append(pd.DataFrame({"lang_pred": names[best], "score": score}))
        return pd.concat(found, ignore_index=True) if found else pd.DataFrame({"lang_pred": [], "score": []})

    return predict


def fold(id_col: str, folds: int) -> Column:
    """A row's fold, fixed by its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the labels of three of four folds."""
    docs = read_table(spark, tables_dir, "documents")
    language = language_of(spark, train(docs.filter(fold("doc_id", 4) != 2)))
    found = docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), language("text").alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` whose text is in a known language or any mixture of them, columns as they came.

    Texts without a letter go.  Without any labelled row to learn from, all others stay."""
    model = train(docs)
    if not model[0]:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language_of(docs.sparkSession, model)("text"))
    return found.filter(F.col("_found.lang_pred") != UNKNOWN).drop("_found")
