"""A language model of words and word pairs as a weighted backoff automaton.

A state is the last word read.  Each pair seen in training is an arc with its
smoothed log-probability.  A word without an arc takes the state's failure arc,
which costs the backoff weight and leads to the root, where every word can be
read.  One left-to-right pass over a text carries the state and adds the weights.

The counts of a large corpus fit no single machine, so the automaton is never
whole: texts are dealt into blocks, a block sends its distinct words and pairs
to the slices of the key range that own them, the slices add up the counts of
all blocks, and each block gets back the totals of what it asked for.  From
these it builds the part of the automaton that its own texts can reach.  A very
common word is asked for once per block, so no slice is hot.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.language import fold
from lendscope.llm.tables import read_table, stored
from lendscope.llm.words import lower_words, mixed, word_hashes

BLOCK_BYTES = 4 << 20  # of text in a block, about
SLICE_BYTES = 16 << 20  # of text per slice of the keys, about
PRIOR = 2.0  # pairs' worth of weight that the single-word distribution has in each state
END = np.uint64(0x5DEECE66D)  # read after the last word; also the state before the first
_ODD = np.uint64(1)
KEY_BITS = 56  # of a key; what blocks ask for is the largest thing that moves

_REQUESTS = "slice long, block long, keys binary, counts binary"
_TOTALS = "block long, slice long, totals binary, tokens long, words long, once long"
_SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def token_keys(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all texts in a row: each token's even word key, the odd key of the pair
    it ends, and the number of tokens per text.  Every text has an end token."""
    hashes = []
    for text in texts:
        hashes += [word_hashes(lower_words(text)), np.array([END])]
    tokens = np.concatenate(hashes) & ~_ODD
    before = np.r_[END & ~_ODD, tokens[:-1]]
    with np.errstate(over="ignore"):
        pairs = mixed(mixed(before) + tokens) | _ODD
    spare = np.uint64(64 - KEY_BITS)
    return tokens >> spare & ~_ODD, pairs >> spare | _ODD, np.array([len(h) + 1 for h in hashes[::2]])


def packed(keys: np.ndarray) -> bytes:
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : KEY_BITS // 8]).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    keys = np.zeros((len(data) * 8 // KEY_BITS, 8), np.uint8)
    keys[:, : KEY_BITS // 8] = np.frombuffer(data, np.uint8).reshape(-1, KEY_BITS // 8)
    return keys.view("<u8").ravel()


def _requests(slices: int):
    """Distinct keys of a block with their counts in its training texts, by slice."""
    shift = np.uint64(KEY_BITS - int(math.log2(slices)))

    def ask(key, block):
        tokens, pairs, lengths = token_keys(block["text"])
        teaches = np.repeat(~block["held_out"].to_numpy(), lengths)
        keys, where = np.unique(np.r_[tokens, pairs], return_inverse=True)
        counts = np.bincount(where, np.r_[teaches, teaches], len(keys)).astype(np.uint32)
        owner = keys >> shift if slices > 1 else np.zeros(len(keys), np.uint64)
        edges = np.r_[0, np.flatnonzero(np.diff(owner)) + 1, len(keys)]
        parts = list(zip(edges[:-1], edges[1:]))
        return pd.DataFrame({
            "slice": [int(owner[a]) for a, _ in parts],
            "block": key[0],
            "keys": [packed(keys[a:b]) for a, b in parts],
            "counts": [counts[a:b].tobytes() for a, b in parts],
        })

    return ask


def _answers(key, asked):
    """Each block's keys' totals over all blocks; the first row also has the slice's word statistics."""
    keys, where = np.unique(unpacked(b"".join(asked["keys"])), return_inverse=True)
    total = np.bincount(where, np.frombuffer(b"".join(asked["counts"]), np.uint32), len(keys)).astype(np.int64)
    words = total[keys & _ODD == 0]
    ends = np.cumsum(asked["keys"].str.len() * 8 // KEY_BITS)
    first = np.r_[True, np.zeros(len(asked) - 1, bool)]
    return pd.DataFrame({
        "block": asked["block"],
        "slice": key[0],
        "totals": [total[w].astype(np.uint64).tobytes() for w in np.split(where, ends[:-1])],
        "tokens": first * words.sum(),
        "words": first * (words > 0).sum(),
        "once": first * (words == 1).sum(),
    })


class Automaton:
    """The arcs, failure weights and root of the states that some texts can reach."""

    def __init__(self, words: np.ndarray, pairs: np.ndarray, counts: tuple, statistics: tuple[int, int]):
        """``words`` has each token's place among the word counts, ``pairs`` among the pair counts."""
        word_counts, pair_counts = counts
        tokens, once = statistics
        unseen = (once + 1) / (tokens + 1) if tokens else 1.0  # share of tokens to expect of words never met
        root = np.where(word_counts > 0, (1 - unseen) * word_counts / max(tokens, 1), unseen)
        root = np.maximum(root, unseen / (tokens + 2))  # when every training word was met once
        self.root = np.log10(root).tolist()
        self.failure = np.log10(PRIOR / (word_counts + PRIOR)).tolist()
        known, at = np.unique(pairs, return_index=True)
        state, word = words[at - 1], words[at]  # the first token follows an end, as does the last one's successor
        weight = np.log10((pair_counts[known] + PRIOR * root[word]) / (word_counts[state] + PRIOR))
        seen = pair_counts[known] > 0
        self.arcs = dict(zip(known[seen].tolist(), weight[seen].tolist()))

    def score(self, state: int, words: list[int], pairs: list[int]) -> float:
        """The log10 probability of one text, read from the state before it."""
        arcs, failure, root, total = self.arcs, self.failure, self.root, 0.0
        for word, pair in zip(words, pairs):
            weight = arcs.get(pair)
            total += failure[state] + root[word] if weight is None else weight
            state = word
        return total


def _scores(tokens: int, words: int, once: int):
    def score(key, block, totals):
        word_keys, pair_keys, lengths = token_keys(block["text"])
        keys, where = np.unique(np.r_[word_keys, pair_keys], return_inverse=True)
        total = np.frombuffer(b"".join(totals.sort_values("slice")["totals"]), np.uint64).astype(np.int64)
        word_at, pair_at = np.split(where, 2)
        automaton = Automaton(word_at, pair_at, (total, total), (tokens, once))
        counts = total[word_at]
        starts = np.r_[0, np.cumsum(lengths)[:-1]]
        base = np.add.reduceat(np.log10((counts + 1) / (tokens + words + 1)), starts)
        end = int(word_at[-1])
        return pd.DataFrame({
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_tokens": lengths,
            "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
            "train_tokens": tokens,
            "base_score": base,
            "score": [
                automaton.score(end, word_at[a : a + n].tolist(), pair_at[a : a + n].tolist())
                for a, n in zip(starts, lengths)
            ],
        })

    return score


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of all texts under a model of those not ``held_out``.

    Takes ``doc_id``, ``text`` and ``held_out``.  ``base_score`` is that of
    single words with one added to each count.  A null or empty text is the end
    token alone; without training texts every score is 0; repeated rows teach
    and are scored one by one.
    """
    docs = docs.select("doc_id", "text", "held_out")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = 1 << max(0, math.ceil(math.log2(max(size, 1) / SLICE_BYTES)))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(size // BLOCK_BYTES + 1))
    dealt = docs.withColumn("block", block)
    asked = dealt.groupBy("block").applyInPandas(_requests(slices), _REQUESTS)
    totals = stored(asked.groupBy("slice").applyInPandas(_answers, _TOTALS), "lm-totals")
    tokens, words, once = (n or 0 for n in totals.agg(F.sum("tokens"), F.sum("words"), F.sum("once")).first())
    answers = totals.select("block", "slice", "totals")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(_scores(tokens, words, once), _SCORES)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability, learned from six of seven folds."""
    docs = read_table(spark, tables_dir, "documents")
    return score_texts(docs.withColumn("held_out", fold("doc_id", 7) == 2))
