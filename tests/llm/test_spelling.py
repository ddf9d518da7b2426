"""Spelling variants against all pairs of words, compared letter by letter."""

import random

import pytest

from lendscope.llm import spelling


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(counts):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if _near(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        out[word] = (n, len(near), best if best and counts[best] >= 5 * n else None)
    roots = {}
    for word in counts:
        root = word
        while out[root][2]:
            root = out[root][2]
        roots[word] = root
    return {w: (n, near, form, counts.get(form), roots[w]) for w, (n, near, form) in out.items()}


@pytest.mark.parametrize("group", [60, 2])
def test_equals_all_pairs(spark, monkeypatch, group):
    monkeypatch.setattr(spelling, "GROUP", group)  # small groups are split down to single characters
    rng = random.Random(2)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(6, 9))) for _ in range(150)}
    words |= {w + "ending" for w in list(words)[:60]} | {"aaaaaa", "aaaaaaa", "ÿ" * 6, "b" * 300, "b" * 301}
    counts = {w: rng.choice([5, 6, 25, 30, 150, 800]) for w in sorted(words)}
    texts = [" ".join([w] * n) for w, n in counts.items()] + [None, "", "short rare", "toofew " * 4, "日本語日本語 " * 9]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(6)
    got = spelling.spelling_variants(docs).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in got} == _expected(counts)
    assert len(got) == len(counts)


def test_words_are_runs_of_letters(spark):
    # U+015B is no letter here, and neither is an accent that stands as a character of its own
    text = "Stra\u00dfe\u00d7stra\u00dfe don't-STOP \u00c9COLES \u00c9coles \u00e9cole1 ecole\u015bx ecoles\u0301x "
    docs = spark.createDataFrame([(text * 5,)], "text string")
    got = {r.word: r.n for r in spelling.spelling_variants(docs).collect()}
    assert got == {"stra\u00dfe\u00d7stra\u00dfe": 5, "\u00c9coles": 10, "ecoles": 5}


def test_no_words(spark, no_documents):
    assert spelling.spelling_variants(no_documents).count() == 0
