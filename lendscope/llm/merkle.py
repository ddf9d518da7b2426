"""A Merkle manifest of a table: digests that prove, row by row, that nothing has changed.

Every row is a leaf.  The leaves of one group, such as a source, form a tree in
which up to ``FAN`` neighbours share a parent; the groups' roots form a tree of
their own, whose root stands for the whole table.

The tree is stored in a van Emde Boas layout: cut at half its height, the top
first and then each subtree below, every part laid out in the same way.  The
smallest stored part is a block of two levels, one row of the manifest.  A row's
siblings therefore lie in few blocks, close together, whatever the size of a
page or file.  Blocks are built bottom-up, each from up to ``BLOCK`` digests, and the
blocks' roots are the leaves of the next round.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.tables import numbered, stored

FAN = 16
BLOCK = FAN * FAN
DIGEST = 32
TOP = -1  # the tree over the groups' roots; groups are numbered from 0

_BLOCKS = "tree long, height int, level int, index long, address long, size int, last boolean, nodes binary, digest string"
_PATHS = "tree long, level int, index long, before array<string>, after array<string>"
_CHECKED = "id string, leaf string, subroot string, proof_sha256 string, folded_root string"


class Manifest(NamedTuple):
    leaves: DataFrame  # group, id, leaf, tree, place: each row's digest and its place among its group's leaves
    blocks: DataFrame  # the trees, two levels a row, in layout order
    roots: DataFrame  # tree, subroot, place: one row per group
    root: str | None  # of the whole table; None if it is empty


def address(depth: int, index: int, height: int, fan: int) -> int:
    """The place of the ``index``-th part at ``depth`` in a full tree of ``height`` levels."""
    at = 0
    while height > 1:
        top = height // 2
        if depth < top:
            height = top
            continue
        below = height - top
        root, index = divmod(index, fan ** (depth - top))
        at += (fan**top - 1) // (fan - 1) + root * ((fan**below - 1) // (fan - 1))
        depth, height = depth - top, below
    return at


_RUNS = [[address(depth, run, 2, FAN) * FAN for run in range(FAN**depth)] for depth in (0, 1)]  # of a block


def row_digest(columns: Sequence[str]) -> Column:
    """The hash of a row: each value with its length in bytes, or ``-`` for null, so that no two rows read alike."""
    values = [F.col(c).cast("string") for c in columns]
    sized = [F.concat(F.octet_length(v).cast("string"), F.lit(":"), v) for v in values]
    return F.sha2(F.concat(*(F.coalesce(v, F.lit("-")) for v in sized)), 256)


def _joined(digests: str) -> str:
    return sha256(digests.encode()).hexdigest()


def _block(digests: list[str], last: bool) -> tuple[bytes, str]:
    """The nodes below a block's root, in layout order, and the root.

    The last block of a tree ends where a single node remains; others always have two levels.
    """
    nodes, level, depth = bytearray(DIGEST * FAN * (FAN + 1)), digests, 1
    while depth >= 0:
        runs = ["".join(level[i : i + FAN]) for i in range(0, len(level), FAN)]
        for start, run in zip(_RUNS[depth], runs):
            nodes[start * DIGEST : start * DIGEST + len(run) // 2] = bytes.fromhex(run)
        if last and len(level) == 1:
            break
        level, depth = [_joined(run) for run in runs], depth - 1
    return bytes(nodes), level[0]


def _siblings(nodes: bytes, size: int, last: bool, slot: int) -> tuple[list[str], list[str]]:
    """The digests before and after a block's leaf ``slot`` and its parent, level by level."""
    before, after = [], []
    for depth in (1, 0):
        if last and size == 1:
            break
        run, place = divmod(slot, FAN)
        start = _RUNS[depth][run] * DIGEST
        at, end = start + place * DIGEST, start + min(FAN, size - run * FAN) * DIGEST
        before.append(nodes[start:at].hex())
        after.append(nodes[at + DIGEST : end].hex())
        slot, size = run, -(-size // FAN)
    return before, after


def _build(nodes: DataFrame, purpose: str) -> DataFrame:
    """The blocks of trees given by ``tree``, ``place``, ``digest`` and ``height``, their number of block levels."""

    def build(level: int):
        def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                out = []
                for r in frame.itertuples(index=False):
                    last = level == r.height - 1
                    where = address(r.height - 1 - level, r.index, r.height, BLOCK)
                    out.append((r.tree, r.height, level, r.index, where, len(r.digests), last, *_block(list(r.digests), last)))
                yield pd.DataFrame(out, columns=["tree", "height", "level", "index", "address", "size", "last", "nodes", "digest"])

        return blocks

    levels, height = [], nodes.agg(F.max("height")).first()[0] or 0
    for level in range(height):
        runs = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("index"), "height").agg(
            F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("digests")
        )
        levels.append(stored(runs.select("tree", "index", "height", "digests").mapInPandas(build(level), _BLOCKS), purpose))
        nodes = levels[-1].filter(~F.col("last")).select("tree", F.col("index").alias("place"), "digest", "height")
    out = nodes.sparkSession.createDataFrame([], _BLOCKS)
    for blocks in levels:
        out = out.union(blocks)
    return out


def _height(leaves: Column) -> Column:
    """Levels of blocks above so many leaves: half the hexadecimal digits of the last place."""
    return F.ceil(F.length(F.hex(leaves - 1)) / 2).cast("int")


def manifest(docs: DataFrame, columns: Sequence[str], group: str = "source", order: str = "doc_id") -> Manifest:
    """The manifest of ``docs`` over the values of ``columns``.

    Leaves ascend by ``order``, null first, then by their digest, so repeated
    rows and rows of one id have a leaf each.  Rows without a group form one,
    which comes first.  An empty table has no root.
    """
    rows = docs.select(F.col(group).alias("group"), F.col(order).alias("id"), row_digest(columns).alias("leaf"))
    placed, _ = numbered(stored(rows, "merkle-leaves"), [F.col("group").asc_nulls_first(), F.col("id").asc_nulls_first(), "leaf"], "merkle-order")
    groups = placed.groupBy("group").agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("leaves"))
    groups = stored(groups.withColumn("height", _height(F.col("leaves"))), "merkle-groups")
    same = placed["group"].eqNullSafe(groups["group"])
    leaves = placed.join(groups, same).select(
        placed["group"], "id", "leaf", "tree", (F.col("position") - F.col("tree")).alias("place"), "height"
    )
    blocks = _build(leaves.withColumnRenamed("leaf", "digest"), "merkle-blocks")
    roots = blocks.filter("last").select("tree", F.col("digest").alias("subroot"))
    roots, count = numbered(roots, ["tree"], "merkle-roots")
    roots = roots.withColumnRenamed("position", "place")
    above = roots.select(F.lit(TOP).cast("long").alias("tree"), "place", F.col("subroot").alias("digest"))
    top = _build(above.withColumn("height", _height(F.lit(count))), "merkle-top")
    whole = top.filter("last").select("digest").first()
    layout = blocks.union(top).repartitionByRange("tree", "address").sortWithinPartitions("tree", "address")
    return Manifest(leaves.drop("height"), stored(layout, "merkle-manifest"), roots, whole and whole[0])


def _below(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each digest that a block holds, all siblings from there to the root of the table."""
    for frame in frames:
        for r in frame.itertuples(index=False):
            rows = []
            for slot in range(r.size):
                before, after = _siblings(r.nodes, r.size, r.last, slot)
                rows.append((r.tree, r.level - 1, r.index * BLOCK + slot, before + list(r.before), after + list(r.after)))
            yield pd.DataFrame(rows, columns=["tree", "level", "index", "before", "after"])


def _lowest(blocks: DataFrame, entries: DataFrame) -> DataFrame:
    """The blocks of level 0 with the siblings above them; ``entries`` has those above each tree's last block."""
    keys, paths = ["tree", "level", "index"], entries
    for level in range(blocks.agg(F.max("level")).first()[0] or 0, 0, -1):
        here = blocks.filter(F.col("level") == level).join(paths, keys)
        paths = stored(entries.union(here.mapInPandas(_below, _PATHS)), "merkle-paths")
    return blocks.filter("level = 0").join(paths, keys)


def _with_paths(found: Manifest) -> DataFrame:
    """The blocks that hold rows' digests, each with its group's root and the siblings above it."""
    top, groups = (found.blocks.filter((F.col("tree") == TOP) == F.lit(t)) for t in (True, False))
    none = F.array().cast("array<string>")
    start = top.filter("last").select("tree", "level", "index", none.alias("before"), none.alias("after"))
    above = _lowest(top, start).mapInPandas(_below, _PATHS).select(F.col("index").alias("place"), "before", "after")
    entries = groups.filter("last").select("tree", "level", "index").join(found.roots.join(above, "place"), "tree")
    entries = stored(entries.select("tree", "level", "index", "before", "after"), "merkle-paths")
    return _lowest(groups, entries).join(found.roots.select("tree", "subroot"), "tree")


def _folded(digest: str, before: Sequence[str], after: Sequence[str]) -> str:
    for left, right in zip(before, after):
        digest = _joined(left + digest + right)
    return digest


def _check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows folded up to the root; each block comes just before its rows."""
    block = None
    for frame in frames:
        out = []
        for r in frame.itertuples(index=False):
            if r.slot < 0:
                block, own_siblings = r, {}
                continue
            slot = int(r.slot)
            if slot not in own_siblings:
                before, after = _siblings(block.nodes, int(block.size), block.last, slot)
                before, after = before + list(block.before), after + list(block.after)
                proof = _joined("".join(x + y for x, y in zip(before, after)))
                own_siblings = {slot: (before, after, proof)}  # rows come in the order of their slots
            before, after, proof = own_siblings[slot]
            start = (_RUNS[1][slot // FAN] + slot % FAN) * DIGEST
            leaf = block.nodes[start : start + DIGEST].hex()
            out.append((r.id, leaf, block.subroot, proof, _folded(r.digest, before, after)))
        yield pd.DataFrame(out, columns=["id", "leaf", "subroot", "proof_sha256", "folded_root"])


def verify(found: Manifest, docs: DataFrame, columns: Sequence[str], group: str = "source", order: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``, held against the manifest.

    ``leaf``, ``subroot`` and ``root`` are the manifest's, ``proof_sha256`` is
    the hash of the siblings on the way from leaf to root, ``folded_root`` is what
    the row as it is now leads to with them, and ``verified`` says whether that
    is the root.  A row belongs to the leaf of its group and id; of several such
    leaves, to an equal one, else to the first.  A row that the manifest lacks
    has nulls and is not verified.
    """
    rows = docs.select(F.col(group).alias("group"), F.col(order).alias("id"), row_digest(columns).alias("digest"))
    first = found.leaves.groupBy(F.col("group").alias("_group"), F.col("id").alias("_id")).agg(
        F.min(F.struct("place", "tree", "leaf")).alias("first"), F.count(F.lit(1)).alias("leaves")
    )
    rows = rows.join(first, F.col("group").eqNullSafe(F.col("_group")) & F.col("id").eqNullSafe(F.col("_id")), "left")
    rows = stored(rows.select("id", "digest", "first", "leaves"), "merkle-rows")
    several = (F.col("leaves") > 1) & (F.col("first.leaf") != F.col("digest"))
    equal = found.leaves.groupBy(F.col("tree").alias("_tree"), F.col("leaf").alias("_leaf")).agg(F.min("place").alias("_place"))
    moved = rows.filter(several).join(equal, (F.col("first.tree") == F.col("_tree")) & (F.col("digest") == F.col("_leaf")), "left")
    place = F.coalesce("_place", "first.place")
    placed = rows.filter(~several).withColumn("_place", F.col("first.place")).unionByName(moved.select("id", "digest", "first", "leaves", place.alias("_place")))
    placed = placed.filter("first IS NOT NULL").select(
        F.col("first.tree").alias("tree"), F.floor(F.col("_place") / BLOCK).alias("index"),
        (F.col("_place") % BLOCK).cast("int").alias("slot"), F.col("id").cast("string").alias("id"), "digest",
    )
    blocks = _with_paths(found).select("tree", "index", F.lit(-1).alias("slot"), "size", "last", "nodes", "before", "after", "subroot")
    stream = blocks.unionByName(placed, allowMissingColumns=True).repartition("tree", "index").sortWithinPartitions("tree", "index", "slot")
    checked = stream.mapInPandas(_check, _CHECKED).withColumn("id", F.col("id").cast(rows.schema["id"].dataType))
    unknown = rows.filter("first IS NULL").select("id", *(F.lit(None).cast("string").alias(c) for c in checked.columns[1:]))
    return checked.unionByName(unknown).select(
        F.col("id").alias(order), "leaf", "subroot", F.when(F.col("leaf").isNotNull(), F.lit(found.root)).alias("root"),
        "proof_sha256", "folded_root", F.coalesce(F.col("folded_root") == F.lit(found.root), F.lit(False)).alias("verified"),
    )
