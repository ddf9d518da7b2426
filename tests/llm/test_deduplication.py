"""Exact copies, near duplicates and repeated passages against brute force."""

from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from lendscope.llm import exact_dedup, line_chunks, mixing, near_duplicates
from lendscope.llm.components import components
from lendscope.llm.members import set_apart
from lendscope.llm.words import lower_words, utf8
from lendscope.session import work_root


def test_copy_groups(documents):
    want = defaultdict(list)
    for r in documents.collect():
        want[utf8(r.text).lower()].append(r.doc_id)
    want = sorted((max(ids), len(ids)) for ids in want.values() if len(ids) > 1)
    got = exact_dedup.copy_groups(documents).collect()
    assert sorted((r.keep_id, r.group_size) for r in got) == want


def test_only_ascii_letters_change_case(spark):
    docs = spark.createDataFrame([(1, "ÉA"), (2, "Éa"), (3, "éa")], "doc_id long, text string")
    assert [r.doc_id for r in exact_dedup.without_copies(docs).orderBy("doc_id").collect()] == [2, 3]


def test_one_of_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(1, "a b")] * 5 + [(2, "c")] + [(None, "d")] * 2, "doc_id long, text string")
    assert sorted(r.text for r in exact_dedup.without_copies(docs).collect()) == ["a b", "c", "d"]


def _families(docs, words, percent):
    sets = {}
    for r in docs.collect():
        own = lower_words(r.text)
        n = min(words, len(own))
        sets[r.doc_id] = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[k + 1 :]:
            a, b = sets[i], sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


def test_near_duplicates_equal_all_pairs(documents):
    for words, percent in ((3, 90), (5, 80)):
        got = near_duplicates.near_duplicates(documents, words, percent).collect()
        assert len(got) == documents.count()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _families(documents, words, percent)


def test_texts_without_an_id_stay(spark):
    near = " ".join(f"w{i}" for i in range(60))
    rows = [(None, "one of its own"), (None, "another text"), (None, near), (9, f"{near} x"), (4, f"{near} y"), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.first_of_each(docs).collect()
    assert sorted(r.text for r in got) == ["", "another text", "one of its own", f"{near} y"]


def test_large_families_are_split_and_stay_whole(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MEETING", 2)
    got = near_duplicates.near_duplicates(documents, 3, 60).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _families(documents, 3, 60)


def test_tree_misses_no_point():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 200, 700)
    points = np.stack([np.bincount(rng.integers(0, near_duplicates.GROUPS, n), minlength=near_duplicates.GROUPS) for n in sizes])
    tree = near_duplicates.CountTree(points, sizes, 70)
    for point, size in list(zip(points, sizes))[::50]:
        passes = np.minimum(points, point).sum(axis=1) >= near_duplicates.least_overlap(sizes, size, 70)
        passes &= (100 * sizes >= 70 * size) & (70 * sizes <= 100 * size)
        assert sorted(tree.search(point, size)) == np.flatnonzero(passes).tolist()


def test_long_unrelated_texts_are_no_candidates(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(map(str, rng.integers(0, 10**6, 8150))) for _ in range(6)]  # made-up words
    texts.append(texts[0] + " " + " ".join(map(str, range(300))))  # a near copy, counted in more groups
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = near_duplicates._sets(docs, 5, 80).toPandas().sort_values("doc_id").rename(columns={"n_shingles": "n"})
    edges = near_duplicates._links(sets, np.array([0]), 80)
    ids = dict(zip(sets["node"], sets["doc_id"]))
    assert [{ids[a], ids[b]} for a, b in edges.itertuples(index=False)] == [{0, 6}]


def test_components_of_a_long_chain(spark):
    edges = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(99, 98)], "a long, b long"))
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {98: 98, 99: 98}


def test_components_of_edges_that_change_when_read_again(spark):
    def stars(frames):
        for frame in frames:
            for family in range(20):
                nodes = 100 * family + np.random.default_rng().permutation(30)
                yield pd.DataFrame({"a": nodes[0], "b": nodes[1:]})

    edges = spark.range(1, numPartitions=1).mapInPandas(stars, "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {100 * family + i: 100 * family for family in range(20) for i in range(30)}


def test_repeated_passages_go_but_for_the_first(spark):
    long_line = " ".join(f"w{i}" for i in range(60))
    short_lines = [" ".join(f"s{k}x{i}" for i in range(15)) for k in range(12)]
    docs = spark.createDataFrame(
        [(1, f"first\n{long_line}\nend"), (2, f"other\nlines\n{long_line}"), (3, "clean text\nof its own"), (4, None),
         (5, "\n".join(["a", *short_lines])), (6, "\n".join(["b", "c", *short_lines, "d"]))],
        "doc_id long, text string",
    )
    got = {r.doc_id: r for r in line_chunks.without_repeats(docs).collect()}
    assert got[1].text == f"first\n{long_line}\nend" and got[1].n_removed == 0
    assert got[2].text == "other\nlines" and got[2].copied_from == [1]
    assert got[3].text == "clean text\nof its own"
    assert got[4].text is None and got[4].n_lines == 0
    assert got[5].n_removed == 0
    assert got[6].n_removed == 12 and got[6].text == "b\nc\nd"


def test_passages_go_whole_whatever_their_lines(spark):
    rows, want = [], {}
    for words in (1, 3, 5, 8, 20):
        for k in range(6):
            passage = [" ".join(f"p{words}x{k}x{i}x{j}" for j in range(words)) for i in range(-(-60 // words))]
            passage.insert(2, "")
            first = len(rows)
            rows += [(first, "\n".join([f"a{first}", *passage, f"b{first}"])), (first + 1, "\n".join([f"c{first} d", *passage, f"e{first}"]))]
            want |= {first: rows[first][1], first + 1: f"c{first} d\ne{first}"}
    rows.append((len(rows), "\n".join(["again"] * 50)))  # repeats itself
    want[len(rows) - 1] = "\n".join(["again"] * 20)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_chunks.without_repeats(docs).collect()} == want


def test_empty_tables(no_documents):
    assert exact_dedup.without_copies(no_documents).count() == 0
    assert near_duplicates.near_duplicates(no_documents).count() == 0
    assert line_chunks.without_repeats(no_documents).count() == 0


def test_filters_store_no_copy_of_the_texts(spark):
    rng = np.random.default_rng(7)
    rows = [(i, rng.bytes(4000).hex(" "), "a") for i in range(300)]  # made-up words
    rows += [(300 + i, rows[i][1], "a") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for keep in (exact_dedup.without_copies, mixing.repeated_to_mix):
        before = _stored_bytes(spark)
        keep(docs).write.format("noop").mode("overwrite").save()
        assert _stored_bytes(spark) - before < 300 * 4000 / 10


def _stored_bytes(spark):
    root = Path(urlparse(work_root(spark)).path)
    return sum(p.stat().st_size for p in root.rglob("*.parquet"))


def test_groups_keep_one_whole_row(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(k, f"{text} {'x' * (k % 2)}", f"s{k}") for k in (3, 8, 5, 2)] + [(7, "", "e"), (7, "", "e"), (1, "alone", None), (None, text, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = near_duplicates.first_of_each(docs).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(2, f"{text} ", "s2"), (7, "", "e"), (7, "", "e"), (1, "alone", None)], key=str)
    got = exact_dedup.without_copies(docs).collect()
    assert sorted(r.source or "" for r in got) == ["", "e", "n", "s5", "s8"]


def test_rows_set_apart_are_in_no_wanted_place(spark):
    rows, wanted = spark.range(5000), spark.range(0, 5000, 50)
    out, rest = set_apart(rows, F.xxhash64("id"), wanted.select(F.xxhash64("id")))
    out, rest = ({r.id for r in part.collect()} for part in (out, rest))
    assert not out & rest and out | rest == set(range(5000))
    assert set(range(0, 5000, 50)) <= rest and len(rest) < 110


def test_filters_keep_the_columns(documents):
    for keep in (exact_dedup.without_copies, near_duplicates.first_of_each):
        assert keep(documents).schema == documents.schema
