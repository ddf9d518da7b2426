"""Merkle manifest: equal to a tree built plainly in Python, and changed rows are found."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lendscope.llm import merkle

COLUMNS = ["doc_id", "source", "text"]


def _hash(text):
    return sha256(text.encode()).hexdigest()


def _leaf(row):
    values = [None if row[c] is None else str(row[c]) for c in COLUMNS]
    return _hash("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def _tree(leaves):
    """The root, and each leaf's siblings in order."""
    siblings, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for out, at in zip(siblings, places):
            run = level[at // 16 * 16 : at // 16 * 16 + 16]
            out += run[: at % 16] + run[at % 16 + 1 :]
        level = [_hash("".join(level[i : i + 16])) for i in range(0, len(level), 16)]
        places = [at // 16 for at in places]
    return level[0], siblings


def _expected(rows):
    groups = {}
    for r in sorted(rows, key=lambda r: (r.source is not None, (r.source or "").encode(), r.doc_id is not None, r.doc_id or 0, _leaf(r))):
        groups.setdefault(r.source, []).append(r)
    trees = {source: _tree([_leaf(r) for r in own]) for source, own in groups.items()}
    root, above = _tree([subroot for subroot, _ in trees.values()])
    out = {}
    for (source, own), upper in zip(groups.items(), above):
        subroot, siblings = trees[source]
        for r, lower in zip(own, siblings):
            out[r.doc_id, source] = (_leaf(r), subroot, root, _hash("".join(lower + upper)))
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 17, "a": 300, "b": 1, "é": 16, "c": 257}, {f"s{i}": i % 3 + 1 for i in range(40)}])
def test_equals_a_plain_tree_and_finds_changes(spark, sizes):
    ids = iter(range(2**60, 2**61))
    rows = [(next(ids), source, None if n % 11 == 3 else f"Text {n} é", n) for source, size in sizes.items() for n in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, place long").repartition(4)
    found = merkle.manifest(docs, COLUMNS)
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text")))
    got = merkle.verify(found, changed, COLUMNS).collect()
    source_of = {r[0]: r[1] for r in rows}
    expected = _expected(docs.collect())
    assert len(got) == len(rows)
    assert {(r.doc_id, source_of[r.doc_id]): (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == expected
    text_of = {r[0]: r[2] for r in rows}
    for r in got:
        assert r.verified == (r.doc_id % 5 != 0 or text_of[r.doc_id] is None) == (r.folded_root == r.root)


def test_three_rounds_of_blocks(spark):
    docs = spark.range(66_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.col("id").cast("string").alias("text"))
    found = merkle.manifest(docs, COLUMNS)
    root, siblings = _tree([_leaf({"doc_id": i, "source": "a", "text": str(i)}) for i in range(66_000)])
    assert found.root == root and found.blocks.filter("tree >= 0").agg(F.max("level")).first()[0] == 2
    got = merkle.verify(found, docs.filter("doc_id % 9973 = 7"), COLUMNS).collect()
    assert len(got) == 7 and all(r.verified and r.proof_sha256 == _hash("".join(siblings[r.doc_id])) for r in got)


def test_repeated_unknown_and_missing_rows(spark, documents, no_documents):
    found = merkle.manifest(documents, COLUMNS)
    got = merkle.verify(found, documents, COLUMNS)
    assert got.count() == documents.count() and got.filter("NOT verified").count() == 0
    odd = spark.createDataFrame([(None, None, "a"), (None, None, "b"), (3, None, None)], "doc_id long, source string, text string")
    assert merkle.verify(merkle.manifest(odd, COLUMNS), odd, COLUMNS).filter("verified").count() == 3
    unknown = merkle.verify(found, odd, COLUMNS).collect()
    assert [(r.verified, r.leaf, r.root) for r in unknown] == [(False, None, None)] * 3
    nothing = merkle.manifest(no_documents, COLUMNS)
    assert nothing.root is None and merkle.verify(nothing, no_documents, COLUMNS).count() == 0


def test_layout_has_no_gaps_and_keeps_subtrees_together():
    fan, height = 3, 5
    places = {(d, i): merkle.address(d, i, height, fan) for d in range(height) for i in range(fan**d)}
    assert sorted(places.values()) == list(range(len(places)))
    below = sorted(at for (d, i), at in places.items() if d >= 2 and i // fan ** (d - 2) == 4)
    assert below == list(range(below[0], below[0] + 13))
