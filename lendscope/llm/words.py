"""Words of a text, their 64-bit hashes, and bounded blocks of rows for tasks.

A word is a run of characters other than space and the control characters
U+0009 to U+000D, which is how ``bytes.split`` cuts UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash

# A-Z to a-z; every other byte, so every other character, stays
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_MAX_CACHED = 400_000


def utf8(text: str | None) -> bytes:
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def lower_words(text: str | None) -> list[bytes]:
    return utf8(text).translate(ASCII_LOWER).split()


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MAX_CACHED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per word; the last words seen are remembered within a task."""
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def mixed(a: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    a = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return a ^ (a >> np.uint64(29))


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Hashes of the word sequences of ``size`` words, in text order; a shorter
    text has one, its whole sequence, and a text without words none."""
    return joined_hashes(word_hashes(words), size)


def joined_hashes(h: np.ndarray, size: int) -> np.ndarray:
    """``shingle_hashes`` of the words with the hashes ``h``."""
    size = min(size, len(h))
    if not size:
        return h
    out = np.zeros(len(h) - size + 1, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            out = mixed(out + h[k : k + len(out)])
    return out


def blocks(frames: Iterable[pd.DataFrame], column: str, max_chars: int) -> Iterator[pd.DataFrame]:
    """The frames' rows in blocks of about ``max_chars`` characters, so that a
    run of long texts does not multiply a task's memory."""
    for frame in frames:
        ends = np.cumsum([len(t) if isinstance(t, str) else 0 for t in frame[column]])
        cut = 0
        while cut < len(frame):
            done = ends[cut - 1] if cut else 0
            end = max(cut + 1, int(np.searchsorted(ends, done + max_chars, side="right")))
            yield frame.iloc[cut:end]
            cut = end
