"""Near-duplicate texts: an exact Jaccard join of word n-gram sets through R-trees of count vectors.

The n-grams of a text are hashed into ``GROUPS`` groups, and the counts per
group are the text's point.  Two texts share at most the sum of the smaller of
each pair of coordinates, and a node of an R-tree bounds that sum for all
points below it by its upper corner.

A tree over the whole corpus would be neither small nor selective, so texts
first meet by their rarest n-grams: of two texts that are similar enough, some
n-gram is among the rarest of both.  Texts that meet are searched through a tree
of their points; what passes the bound makes clusters, and each cluster's texts
are brought together once, where a second tree proposes pairs and their sets
decide.  Counts of long texts are large and differ little between any two of
them, so longer texts are counted in more groups, and pairs that a tree proposes
must also share enough by these finer counts.  Equal sets are one point throughout, and texts already known to be
connected are not compared again, so a large family of copies costs little
more than its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.components import components
from lendscope.llm.members import Members, set_apart
from lendscope.llm.tables import read_table, stored
from lendscope.llm.words import blocks, joined_hashes, lower_words, shingle_hashes, word_hashes

GROUPS = 128  # coordinates in a tree
PER_GROUP = 8  # n-grams in a group of the finer counts, at most on average; random texts then fail the bound
LEAF = 32  # points below a node of the tree
CELLS = 1 << 20  # of each of the two sketches that tell common n-grams and words from rare ones
MEETING = 2000  # texts of one key or cluster that a task compares; larger ones are split
BLOCK_CHARS = 2_000_000

_SETS = "doc_id long, node long, n_shingles long, point binary, keys array<long>"


def least_overlap(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """The n-grams that sets of sizes ``a`` and ``b`` share at least when similar enough."""
    return -(-percent * (a + b) // (100 + percent))


class CountTree:
    """An R-tree over count vectors, packed level by level in the order given by size and coordinates."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, percent: int):
        self.order = np.lexsort((points[:, 1], points[:, 0], sizes))
        self.points, self.sizes, self.percent = points[self.order], sizes[self.order], percent
        self.levels = [(self.points, self.sizes, self.sizes)]
        while len(self.levels[-1][0]) > LEAF:
            corner, low, high = self.levels[-1]
            edges = np.arange(0, len(corner), LEAF)
            self.levels.append(tuple(f.reduceat(x, edges, axis=0) for f, x in ((np.maximum, corner), (np.minimum, low), (np.maximum, high))))

    def search(self, point: np.ndarray, size: int) -> np.ndarray:
        """Places of the points whose overlap with ``point`` may suffice."""
        at = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            corner, low, high = (x[at] for x in self.levels[depth])
            fits = (100 * high >= self.percent * size) & (self.percent * low <= 100 * size)
            fits &= np.minimum(corner, point).sum(axis=1) >= least_overlap(low, size, self.percent)
            at = at[fits]
            if depth:
                below = len(self.levels[depth - 1][0])
                at = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
                at = at[at < below]
        return self.order[at]


def linked(points: np.ndarray, sizes: np.ndarray, percent: int, similar=None) -> list[tuple[int, int]]:
    """Edges that connect what similar pairs connect, one fewer than the texts of each component.

    ``similar(i, js)`` decides about the pairs that pass the bound; without it,
    passing is enough.  A text that has been reached is not compared again.
    """
    tree, waiting, edges = CountTree(points, sizes, percent), np.ones(len(points), bool), []
    for start in range(len(points)):
        reached = [start] if waiting[start] else []
        waiting[start] = False
        while reached:
            i = reached.pop()
            if not waiting.any():
                return edges
            near = tree.search(points[i], sizes[i])
            near = near[waiting[near]]
            if similar is not None and len(near):
                near = near[similar(i, near)]
            waiting[near] = False
            edges += [(i, int(j)) for j in near]
            reached += near.tolist()
    return edges


def _counts(shingles: np.ndarray) -> np.ndarray:
    """The n-grams in each group: ``GROUPS`` groups, doubled until few enough n-grams fall in one."""
    groups = GROUPS
    while len(shingles) > PER_GROUP * groups:
        groups *= 2
    return np.bincount((shingles >> np.uint64(20)) % np.uint64(groups), minlength=groups).astype(np.int32)


def _merged(counts: np.ndarray, groups: int) -> np.ndarray:
    """``counts`` in fewer groups."""
    return counts if len(counts) == groups else counts.reshape(-1, groups).sum(axis=0, dtype=np.int32)


def _may_be_similar(counts: list[np.ndarray], sizes: np.ndarray, percent: int):
    """Which of the texts ``js`` share enough with text ``i`` by their finest common counts."""

    def check(i: int, js: np.ndarray) -> np.ndarray:
        if len(counts[i]) == GROUPS:
            return np.ones(len(js), bool)  # the tree has compared these counts
        shared = np.zeros(len(js), np.int64)
        for at, j in enumerate(js):
            groups = min(len(counts[i]), len(counts[j]))
            shared[at] = np.minimum(_merged(counts[i], groups), _merged(counts[j], groups)).sum()
        return shared >= least_overlap(sizes[i], sizes[js], percent)

    return check


def _commonness(docs: DataFrame, words: int) -> np.ndarray:
    """Four times the binary logarithm of what falls in each cell in all texts: ``CELLS`` cells of n-grams, then as many of words."""
    parts = 256

    def packed(counts: np.ndarray) -> tuple[int, bytes]:
        bytes_each = next(k for k in (1, 2, 4, 8) if int(counts.max()) < 1 << 8 * k)
        return bytes_each, counts.astype(f"u{bytes_each}").tobytes()

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, CELLS), np.int64)
        for block in blocks(frames, "text", BLOCK_CHARS):
            texts = [word_hashes(lower_words(t)) for t in block["text"]]
            for row, found in zip(total, ([joined_hashes(h, words) for h in texts], texts)):
                row += np.bincount((np.concatenate(found) % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        rows = [(part, *packed(x)) for part, x in enumerate(np.split(total.ravel(), parts))]
        yield pd.DataFrame(rows, columns=["part", "bytes_each", "counts"])

    def add(rows):
        total = np.zeros(2 * CELLS // parts, np.int64)
        for bytes_each, counts in zip(rows["bytes_each"], rows["counts"]):
            total += np.frombuffer(counts, f"u{bytes_each}").astype(np.int64)
        return pd.DataFrame({"part": rows["part"][:1], "bytes_each": [8], "counts": [total.tobytes()]})

    schema = "part int, bytes_each int, counts binary"
    sketch = docs.select("text").mapInPandas(count, schema).groupBy("part").applyInPandas(add, schema)
    rows = sorted(sketch.collect())  # 2 x CELLS numbers in all
    counts = np.frombuffer(b"".join(r["counts"] for r in rows), np.int64) if rows else np.zeros(2 * CELLS)
    return (4 * np.log2(counts + 1)).astype(np.uint8)


def _ranks(found: np.ndarray, at: np.ndarray, hashes: np.ndarray, common: np.ndarray, words: int) -> np.ndarray:
    """Sortable numbers of a text's n-grams ``found`` at places ``at``, rarest first, the same in every text.

    The n-grams' own cells tell which are very common.  In a large corpus all
    other cells are about equally full, and the n-grams of rarer words go first.
    """
    words = min(words, len(hashes))
    word = np.r_[0, np.cumsum(common[CELLS + (hashes % np.uint64(CELLS)).astype(np.int64)], dtype=np.int64)]
    rarity = (word[at + words] - word[at]) // words
    own = common[found % np.uint64(CELLS)].astype(np.uint64) >> np.uint64(2)
    return (own << np.uint64(57)) | (rarity.astype(np.uint64) << np.uint64(49)) | (found >> np.uint64(15))


def _sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per text: its set's hash, size and point, and the rarest n-grams by which it meets others."""
    common = docs.sparkSession.sparkContext.broadcast(_commonness(docs, words))

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(frames, "text", BLOCK_CHARS):
            out = []
            for doc_id, text in zip(block["doc_id"], block["text"]):
                hashes = word_hashes(lower_words(text))
                found, at = np.unique(joined_hashes(hashes, words), return_index=True)
                n = len(found)
                rank = _ranks(found, at, hashes, common.value, words)
                first = n - -(-percent * n // 100) + 1 if n else 0
                keys = np.partition(rank, first - 1)[:first] if n else rank
                node = np.int64(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).astype(np.int64))
                out.append((doc_id, node, n, _counts(found).tobytes(), keys.astype(np.int64)))
            yield pd.DataFrame(out, columns=["doc_id", "node", "n_shingles", "point", "keys"])

    return stored(docs.select("doc_id", "text").mapInPandas(describe, _SETS), "near-sets")


def _meetings(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` with ``meeting``, such that any two rows of a group have one in common.

    Groups of up to ``MEETING`` rows meet at once.  A larger one is dealt into
    parts and every two parts meet, which no exact join of its rows can avoid.
    """
    large = rows.groupBy(group).count().filter(F.col("count") > MEETING)
    large = stored(large.select(group, F.ceil(F.col("count") * 2 / MEETING).alias("_parts")), "near-large")
    part = F.pmod(F.xxhash64("node"), F.col("_parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1), lambda q: q != part)
    pairs = F.transform(others, lambda q: F.least(part, q) * F.col("_parts") + F.greatest(part, q))
    here = F.when(F.col("_parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)
    return rows.join(large, group, "left").withColumn("meeting", F.explode(here)).drop("_parts")


def _candidates(nodes: DataFrame, percent: int) -> DataFrame:
    """Edges between sets that share a rare n-gram and pass the tree's bound, enough to connect all such pairs.

    Rare n-grams that bring the very same sets together say the same thing, so one of them is searched.
    """
    keys = nodes.select("node", "n_shingles", F.explode("keys").alias("key"))
    groups = keys.groupBy("key").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("node")).alias("members"),
        F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"),
    ).filter((F.col("size") > 2) | ((F.col("size") == 2) & (100 * F.col("low") >= percent * F.col("high"))))
    shared = groups.groupBy("size", "members", "low", "high").agg(F.min("key").alias("key")).select("key")
    shared = stored(shared, "near-keys")
    is_shared = Members(shared, F.col("key"))

    def kept(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sizes = frame["keys"].map(len).to_numpy()
            found = pd.DataFrame({"key": np.concatenate([*frame["keys"], np.zeros(0, np.int64)]), "node": np.repeat(frame["node"].to_numpy(), sizes)})
            yield found[is_shared(found["key"].to_numpy())]

    keys = nodes.select("node", "keys").mapInPandas(kept, "key long, node long")
    met = _meetings(stored(keys.join(shared, "key", "left_semi"), "near-met"), "key")
    rows = met.join(nodes.select("node", F.col("n_shingles").alias("n"), "point"), "node")
    rows = rows.repartition("key", "meeting").sortWithinPartitions("key", "meeting", "node")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = None
        for frame in frames:
            frame = frame if left is None else pd.concat([left, frame], ignore_index=True)
            place = frame[["key", "meeting"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]).any(axis=1)])
            left = frame.iloc[starts[-1] :]  # may go on in the next frame
            yield _links(frame.iloc[: starts[-1]], starts[:-1], percent)
        if left is not None:
            yield _links(left, np.array([0]), percent)

    return rows.select("key", "meeting", "node", "n", "point").mapInPandas(search, "a long, b long")


def _links(rows: pd.DataFrame, starts: np.ndarray, percent: int) -> pd.DataFrame:
    """Candidate edges of groups of rows that start at ``starts``."""
    if not len(rows):
        return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
    counts = [np.frombuffer(p, np.int32) for p in rows["point"]]
    points = np.stack([_merged(c, GROUPS) for c in counts])
    sizes, nodes = rows["n"].to_numpy(), rows["node"].to_numpy()
    similar = _may_be_similar(counts, sizes, percent)
    chained = np.minimum(points[1:], points[:-1]).sum(axis=1) >= least_overlap(sizes[1:], sizes[:-1], percent)
    chained = np.r_[False, chained]
    chained[starts] = False
    for i in np.flatnonzero(chained & (sizes > PER_GROUP * GROUPS)):
        chained[i] = similar(i, np.array([i - 1]))[0]
    broken = np.add.reduceat(~chained, starts) - 1  # neighbours in a group that fail the bound
    ends = np.r_[starts[1:], len(rows)]
    simple = np.repeat((broken == 0) | (ends - starts == 2), ends - starts)
    at = np.flatnonzero(chained & simple)
    edges = [np.stack([nodes[at - 1], nodes[at]], axis=1)]
    for a, b in zip(starts, ends):
        if not simple[a]:
            found = linked(points[a:b], sizes[a:b], percent, _may_be_similar(counts[a:b], sizes[a:b], percent))
            edges.append(nodes[a:b][np.array(found, int).reshape(-1, 2)])
    return pd.DataFrame(np.concatenate(edges), columns=["a", "b"])


def _verified(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges between the similar sets of each cluster; takes ``cluster``, ``node`` and ``text``."""

    def verify(rows):
        rows = rows.sort_values("node")  # the same edges in every run
        sets = [np.unique(shingle_hashes(lower_words(t), words)) for t in rows["text"]]
        sizes, nodes = np.array([len(s) for s in sets]), rows["node"].to_numpy()
        counts = [_counts(s) for s in sets]
        points = np.stack([_merged(c, GROUPS) for c in counts])
        may_be_similar = _may_be_similar(counts, sizes, percent)
        names = np.unique(np.concatenate(sets), return_inverse=True)[1]
        members = np.split(names, np.cumsum(sizes)[:-1])
        in_set = np.zeros(names.max() + 1, np.int32)

        def similar(i, js):
            passed = may_be_similar(i, js)
            if passed.any():
                js = js[passed]
                in_set[members[i]] = 1
                both = np.add.reduceat(in_set[np.concatenate([members[j] for j in js])], np.cumsum(sizes[js]) - sizes[js])
                in_set[members[i]] = 0
                passed[passed] = 100 * both >= percent * (sizes[i] + sizes[js] - both)
            return passed

        found = linked(points, sizes, percent, similar)
        return pd.DataFrame(nodes[np.array(found, int).reshape(-1, 2)], columns=["a", "b"])

    return _meetings(texts, "cluster").groupBy("cluster", "meeting").applyInPandas(verify, "a long, b long")


def _with_id_in(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents of ``wanted``, and a few others, without a shuffle of all texts."""
    place = F.xxhash64("doc_id")
    is_wanted = Members(wanted, place)

    def kept(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.loc[is_wanted(frame["place"].to_numpy()), ["doc_id", "text"]]

    rows = docs.filter("doc_id IS NOT NULL").select("doc_id", "text", place.alias("place"))
    return rows.mapInPandas(kept, "doc_id long, text string")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id linked to the text in any number of steps.

    Texts link when the distinct ``words``-word sequences of one and the other,
    A-Z lower-cased, have a Jaccard similarity of at least ``percent`` in a
    hundred.  A shorter text is one sequence; a null text or one without words
    has none and links with nothing.  Repeated rows are copies.
    """
    sets = _sets(docs, words, percent)
    nodes = sets.filter("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), *(F.first(c).alias(c) for c in ("n_shingles", "point", "keys"))
    )
    nodes = stored(nodes, "near-nodes")
    first = nodes.select("node", "first_id")
    clusters = components(_candidates(nodes, percent)).select("node", F.col("component").alias("cluster"))
    wanted = stored(clusters.join(first, "node").withColumnRenamed("first_id", "doc_id"), "near-clusters")
    texts = _with_id_in(docs, wanted).join(wanted, "doc_id").dropDuplicates(["node"])
    groups = components(_verified(stored(texts, "near-texts"), words, percent))
    least = first.join(groups, "node").groupBy("component").agg(F.min("first_id").alias("least_id"))
    joined = groups.join(least, "component").select("node", "least_id")
    ids = stored(first.join(joined, "node", "left").select("node", F.coalesce("least_id", "first_id").alias("component_id")), "near-ids")
    return sets.join(ids, "node", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def first_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one text of each group of near duplicates, the one of the smallest id, columns as they came.

    Rows without an id are texts like others, and stay where no row of their group has one.
    A text is known by a 64-bit hash, and only texts that may be in a group are shuffled."""
    text_key = F.xxhash64("text")
    found = near_duplicates(docs.select(text_key.alias("doc_id"), "text"), words, percent).filter("n_shingles > 0")
    members = found.groupBy(F.col("doc_id").alias("_text"), F.col("component_id").alias("_group")).count()
    members = stored(members, "near-members")
    shared = members.groupBy("_group").agg(F.sum("count").alias("rows")).filter("rows > 1")
    groups = stored(members.join(shared, "_group", "left_semi").select("_text", "_group"), "near-groups")
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    alone, others = set_apart(rows, text_key, groups.select("_text"))
    others = others.withColumn("_text", text_key).join(groups, "_text", "left")
    first = F.min_by(F.struct(*docs.columns), F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_first")
    kept = others.filter("_group IS NOT NULL").groupBy("_group").agg(first).select("_first.*")
    return alone.unionByName(others.filter("_group IS NULL").select(*rows.columns)).select(*docs.columns).unionByName(kept)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=90)
