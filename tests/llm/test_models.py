"""Language, language-model and line-label results against brute force and held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.llm import backoff_lm, language, line_labels
from lendscope.llm.words import lower_words


@pytest.fixture(scope="module")
def two_languages(spark):
    """Made-up languages of different syllables."""
    rng = random.Random(2)
    syllables = {"aa": ["ka", "to", "ri", "mo"], "bb": ["ber", "sch", "ung", "ein"]}
    rows = []
    for i in range(80):
        lang = ("aa", "bb")[i % 2]
        words = ["".join(rng.choice(syllables[lang]) for _ in range(rng.randint(1, 4))) for _ in range(40)]
        rows.append((i, " ".join(words), lang))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_languages(spark, two_languages):
    predict = language.language_of(spark, language.train(two_languages.filter("doc_id < 40")))
    got = two_languages.filter("doc_id >= 40").select("lang", predict("text").alias("f")).select("lang", "f.*").collect()
    assert all(r.lang == r.lang_pred and r.score > 0.9 for r in got)


def test_mixture_shares(two_languages):
    langs, likely = language.train(two_languages)
    one, other = (r.text for r in two_languages.orderBy("doc_id").limit(2).collect())
    share = language.mixtures([one, other, f"{one} {other}", ""], likely)
    assert np.allclose(share[:2], np.eye(2), atol=0.05)
    assert 0.3 < share[2, 0] < 0.7
    assert not share[3].any()


def test_mixtures_and_unlabelled_texts_stay(spark):
    # made-up languages of different letters
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(60)) for letters in ("abcd", "efgh", "ijkl")]
    rows = [(i, text, lang) for i, (text, lang) in enumerate(zip(texts, ("aa", "bb", "cc")))]
    rows += [(3, " ".join(texts), None), (4, "12 !?", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for known in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        assert sorted(r.doc_id for r in language.in_known_language(known).collect()) == [0, 1, 2, 3]


def test_texts_without_letters_and_without_a_model(spark, documents, no_documents):
    predict = language.language_of(spark, language.train(documents))
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {(r.f.lang_pred, r.f.score) for r in odd.select(predict("text").alias("f")).collect()} == {("und", 0.0)}
    untrained = language.language_of(spark, language.train(no_documents))
    assert {r.f.lang_pred for r in documents.select(untrained("text").alias("f")).collect()} == {"und"}


def test_scores_equal_a_plain_walk(documents):
    rows = documents.withColumn("held_out", F.col("doc_id") % 3 == 0)
    words, pairs, texts = Counter(), Counter(), {}
    for r in rows.collect():
        own = [*lower_words(r.text), None]
        texts[r.doc_id] = own
        if not r.held_out:
            words.update(own)
            pairs.update(zip([None, *own], own))
    total, kinds = sum(words.values()), len(words)
    unseen = (sum(n == 1 for n in words.values()) + 1) / (total + 1)
    prior = backoff_lm.PRIOR

    def probability(before, word):
        alone = (1 - unseen) * words[word] / total if words[word] else unseen
        return (pairs[before, word] + prior * alone) / (words[before] + prior)

    for r in backoff_lm.score_texts(rows).collect():
        own = texts[r.doc_id]
        assert (r.n_tokens, r.train_tokens) == (len(own), total)
        assert r.n_known == sum(words[w] > 0 for w in own)
        assert math.isclose(r.base_score, sum(math.log10((words[w] + 1) / (total + kinds + 1)) for w in own), rel_tol=1e-9)
        assert math.isclose(r.score, sum(math.log10(probability(b, w)) for b, w in zip([None, *own], own)), rel_tol=1e-9)


def test_many_blocks_and_slices_change_nothing(documents, monkeypatch):
    rows = documents.withColumn("held_out", F.col("doc_id") % 3 == 0)
    want = sorted((r.doc_id, round(r.score, 6)) for r in backoff_lm.score_texts(rows).collect())
    monkeypatch.setattr(backoff_lm, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(backoff_lm, "SLICE_BYTES", 3000)
    assert sorted((r.doc_id, round(r.score, 6)) for r in backoff_lm.score_texts(rows).collect()) == want


def test_models_of_empty_tables(no_documents):
    assert backoff_lm.score_texts(no_documents.withColumn("held_out", F.lit(False))).count() == 0
    assert line_labels.judge(no_documents, None).count() == 0


def test_base_measures(documents):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for r in documents.collect():
        text = r.text or ""
        words, lines = word.findall(text), [x for x in text.split("\n") if word.search(x)]
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert line_labels.base_measures(r.text) == want


def test_decoding_finds_the_best_labels():
    rng = np.random.default_rng(4)
    for _ in range(30):
        features, state, follow = rng.normal(size=(6, 7)), rng.normal(size=7), rng.normal(size=(2, 2))
        gain = features @ state

        def score(labels):
            return sum(gain[i] for i in range(6) if labels[i]) + sum(follow[a, b] for a, b in zip(labels, labels[1:]))

        best = max(([k >> i & 1 for i in range(6)] for k in range(64)), key=score)
        assert line_labels.content_lines(features, (state, follow)).astype(int).tolist() == best


def test_junk_goes_and_prose_stays(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(60):
        words = ["".join(rng.choice("abcdeioust") for _ in range(rng.randint(2, 9))) for _ in range(90)]
        if i % 2:
            words = [w + "###" for w in words]
        rows.append((i, "\n".join(" ".join(words[k : k + 15]) + "." for k in range(0, 90, 15))))
        labels.append((i, 1 - i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels[:40], "doc_id long, quality int")
    field = line_labels.train(docs, known)
    assert {r.doc_id: r.kept for r in line_labels.judge(docs, field).collect()} == {i: i % 2 == 0 for i in range(60)}
    assert line_labels.train(docs, known.filter("quality = 1")) is None


def test_ends_of_long_texts_are_learned(spark):
    rng = random.Random(6)
    prose = [" ".join("".join(rng.choice("abcdeioust") for _ in range(6)) for _ in range(12)) + "." for _ in range(90)]
    junk = [f"### {i} | $$$ | ###" for i in range(40)]
    rows = [(i, "\n".join(prose[:50] + (prose[50:] if i % 2 else junk)), i % 2) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    field = line_labels.train(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    features = np.array([line_labels.line_features(line.encode()) for line in junk])
    assert not line_labels.content_lines(features, field).any()
