"""Quality of texts by labelling their lines as content or boilerplate.

A linear-chain conditional random field scores a whole sequence of labels: what
each line looks like, and which label follows which.  Viterbi decoding finds the
best sequence, and the share of characters in content lines decides about the
text.  The field is fitted to a bounded sample of texts whose quality is known.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.tables import read_table
from lendscope.llm.words import blocks, utf8

SYMBOLS = b"#*$%&|<>"
TRAIN_TEXTS = 2000  # labelled texts the field is fitted to, at most
TRAIN_LINES = 48  # lines of a sequence; longer texts are cut into several
LEAST_CONTENT = 0.5  # share of characters in content lines of a text that stays
LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of the words
BLOCK_CHARS = 2_000_000
_SYMBOLS_AND_LETTERS = SYMBOLS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ!"


def line_features(line: bytes) -> tuple[float, ...]:
    """What a line with a word looks like: its shares of symbols, capitals and
    distinct words, word length, length, and whether it ends a sentence."""
    words = line.split()
    size = len(line)
    plain = len(line.translate(None, SYMBOLS))
    lower = len(line.translate(None, _SYMBOLS_AND_LETTERS))
    return (
        1.0,
        min(1.0, 8 * (size - plain) / size),
        (plain - lower) / size,
        len(set(words)) / len(words),
        min(len(words), 50) / 50,
        min(size / len(words), 20) / 20,
        float(line.rstrip()[-1:] in b".?!"),
    )


N_FEATURES = 7


def base_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, and the words that lie
    in three-word windows found twice or more."""
    raw = utf8(text)
    words = raw.split()
    letters = sum(map(len, words)) - len(b"".join(words).translate(None, _FIRST_BYTES))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    seen: set[bytes] = set()
    repeated_lines = 0
    for line in raw.split(b"\n"):
        if line in seen:
            repeated_lines += 1
        elif line.split(None, 1):
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    covered = 0
    if len(counts) < len(windows):
        past = 0
        for at, window in enumerate(windows):
            if counts[window] > 1:
                covered += at + 3 - max(past, at)
                past = at + 3
    return len(words), letters, symbols, repeated_lines, covered


# removing these leaves the bytes that continue a character
_FIRST_BYTES = bytes(b for b in range(256) if not 0x80 <= b < 0xC0)


def fit_field(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features for content, and of each pair of neighbouring labels.

    ``features`` is texts x lines x features, padded.  Gradient ascent on the
    likelihood of the labels; the expected labels come from forward and backward
    sums over all sequences.
    """
    texts, lines, _ = features.shape
    here = np.arange(lines) < lengths[:, None]
    both = here[:, 1:] & here[:, :-1]
    state, follow = np.zeros(features.shape[2]), np.zeros((2, 2))
    truth = np.stack([~labels & here, labels & here], axis=2).astype(float)
    met = np.einsum("nta,ntb->ab", truth[:, :-1] * both[..., None], truth[:, 1:])
    for _ in range(steps):
        score = np.zeros((texts, lines, 2))
        score[:, :, 1] = features @ state
        ahead, back = score.copy(), np.zeros_like(score)
        for t in range(1, lines):
            ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + follow, axis=1)
        for t in range(lines - 2, -1, -1):
            sums = np.logaddexp.reduce(follow + (score[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
            back[:, t] = np.where(both[:, t, None], sums, 0)
        total = np.logaddexp.reduce(ahead[np.arange(texts), lengths - 1], axis=1)[:, None, None]
        expected = np.exp(np.minimum(ahead + back - total, 0)) * here[..., None]
        pair = ahead[:, :-1, :, None] + follow + (score[:, 1:] + back[:, 1:])[:, :, None, :] - total[..., None]
        pairs = (np.exp(np.minimum(pair, 0)) * both[..., None, None]).sum(axis=(0, 1))
        n = here.sum()
        state += 4 * (np.einsum("nt,ntf->f", truth[..., 1] - expected[..., 1], features) / n - 1e-3 * state)
        follow += 2 * ((met - pairs) / n - 1e-3 * follow)
    return state, follow


def content_lines(features: np.ndarray, field: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The most probable labels of a text's lines, true for content (Viterbi decoding)."""
    state, follow = field
    gain = (features @ state).tolist()
    (stay0, to1), (to0, stay1) = follow.tolist()
    boiler, content, came = 0.0, gain[0], []
    for g in gain[1:]:
        from_content = content + to0 > boiler + stay0, content + stay1 >= boiler + to1
        came.append(from_content)
        boiler, content = max(content + to0, boiler + stay0), max(content + stay1, boiler + to1) + g
    label = content >= boiler
    labels = [label]
    for from_content in reversed(came):
        label = from_content[label]
        labels.append(label)
    return np.array(labels[::-1], bool)


def _worded_lines(text: str | None) -> list[bytes]:
    return [line for line in utf8(text).split(b"\n") if line.split(None, 1)]


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray] | None:
    """The field fitted to ``TRAIN_TEXTS`` texts of known ``quality``, 0 or 1, half of each
    where there are enough; none without examples of both."""
    known = labels.filter("quality in (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
    sample = None
    for quality in (0, 1):
        some = known.filter(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_TEXTS // 2)
        sample = some if sample is None else sample.union(some)

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            lines = [_worded_lines(t) for t in frame["text"]]
            found = [np.array([line_features(x) for x in own]).tobytes() for own in lines]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "quality": frame["quality"], "features": found})

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # TRAIN_TEXTS rows at most
    found = rows.mapInPandas(describe, "doc_id long, quality int, features binary").toPandas().sort_values("doc_id")
    each = [np.frombuffer(f).reshape(-1, N_FEATURES) for f in found["features"]]
    use = np.array([len(x) > 0 for x in each], bool)
    good = found["quality"].to_numpy()[use] == 1
    if good.all() or not good.any():
        return None
    cut = [
        (x[k : k + TRAIN_LINES], is_good) for x, is_good in zip((x for x in each if len(x)), good) for k in range(0, len(x), TRAIN_LINES)
    ]
    padded = np.zeros((len(cut), TRAIN_LINES, N_FEATURES))
    for k, (x, _) in enumerate(cut):
        padded[k, : len(x)] = x
    lengths, good = np.array([len(x) for x, _ in cut]), np.array([is_good for _, is_good in cut])
    return fit_field(padded, np.repeat(good[:, None], TRAIN_LINES, axis=1), lengths)


def judge(docs: DataFrame, field: tuple[np.ndarray, np.ndarray] | None) -> DataFrame:
    """Measures of every text, whether they alone rule it out, and whether it is kept.

    A null, empty or very short text fails the base rules.  Without a field all
    lines count as content.  Repeated rows give repeated results.
    """
    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(frames, "text", BLOCK_CHARS):
            out = []
            for doc_id, text in zip(block["doc_id"], block["text"]):
                base = base_measures(text)
                failed = base[0] < LEAST_WORDS or 100 * base[4] > MOST_REPEATED * base[0]
                share, lines = 1.0, _worded_lines(text)
                if field is not None and lines:
                    label = content_lines(np.array([line_features(x) for x in lines]), field)
                    size = np.array([len(x) for x in lines])
                    share = float(size[label].sum() / size.sum())
                out.append((doc_id, *base, failed, not failed and share >= LEAST_CONTENT, share))
            yield pd.DataFrame(out, columns=_COLUMNS)

    return docs.select("doc_id", "text").mapInPandas(measure, _SCHEMA)


_COLUMNS = [
    "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"
]
_SCHEMA = ", ".join(f"{c} {t}" for c, t in zip(_COLUMNS, ["long"] * 6 + ["boolean"] * 2 + ["double"]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's line quality, with the field learned from the ``labels`` table."""
    docs = read_table(spark, tables_dir, "documents")
    return judge(docs, train(docs, read_table(spark, tables_dir, "labels")))
