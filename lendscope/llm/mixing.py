"""Mixes of sources to target weights by pivotal rounding.

A source's target, divided by its size, is the number of copies each of its
documents should have: whole copies plus a fraction.  Pivotal rounding settles
the fractions: two documents meet, and words' worth of fraction moves at random
from one to the other until one of them is taken or left; the other meets the
next.  What moves keeps both the expected copies of each document and the
source's total words.  Documents meet in bounded groups, and the one open
document of each group goes up a tree of further groups until a single one is
left per source, which a last draw settles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.tables import numbered, read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
GROUP = 1000  # documents that meet in one group
MOST = 3  # copies of a document, and times its size a source gives, at most
_SETTLED = 1e-9


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: ``source_size``, ``docs``, ``source_no`` and ``target``.

    Weights 1, 2, 3, repeating, go to the sources in code point order, null
    last.  The targets share the size of all sources by weight; one stops at
    ``MOST`` times its source's size and the others share the rest.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    sources, _ = numbered(totals, [F.col("source").asc_nulls_last()], "mix-sources")
    sources = sources.withColumnRenamed("position", "source_no").withColumn("_weight", F.col("source_no") % 3 + 1)
    most = F.col("source_size") * MOST
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share, stopped = 0.0, None
    while True:
        full = F.col("_weight") * share >= most
        at, given, weight = sources.agg(
            F.sum(full.cast("long")), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("_weight")))
        ).first()
        if at == stopped or not weight:
            break
        share, stopped = (total - (given or 0)) / weight, at
    return sources.withColumn("target", F.least(most.cast("double"), F.col("_weight") * F.lit(share))).drop("_weight")


def _meet(group: pd.DataFrame, seed: list[int], last: bool) -> pd.DataFrame:
    """Settles all fractions of a group but one, largest documents first, and that one too when ``last``."""
    group = group.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
    part, size = group["part"].to_numpy(copy=True), group["size"].to_numpy()
    draws = np.random.default_rng(seed).random(len(part) + 1)
    held = None
    for k in range(len(part)):
        if not _SETTLED < part[k] < 1 - _SETTLED:
            continue
        if held is None:
            held = k
            continue
        ratio = size[held] / size[k]
        up = min(1 - part[held], part[k] / ratio)  # the held document gains, or loses
        down = min(part[held], (1 - part[k]) / ratio)
        gain = up if draws[k] * (up + down) < down else -down
        part[held] += gain
        part[k] -= gain * ratio
        if not _SETTLED < part[held] < 1 - _SETTLED:
            held = k if _SETTLED < part[k] < 1 - _SETTLED else None
    if last and held is not None:
        part[held] = draws[-1] < part[held]
    near = np.rint(part)
    group["part"] = np.where(np.abs(part - near) <= _SETTLED, near, part)
    return group


def _meeting(seed: int, level: int, last: bool):
    def meet(key, group):
        return _meet(group, [seed, level, *map(int, key)], last)

    return meet


def mix(docs: DataFrame, seed: int = 0, also: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``size``) with ``source_size``, ``target`` and ``copies``.

    Columns named in ``also`` come along.  Documents of size 0 add nothing and get the whole copies alone.  A null
    source is a source; an empty table gives an empty mix.  Draws depend on the
    seed and the documents only, so reruns agree.
    """
    docs = stored(docs.select(*also, "doc_id", "source", "size"), "mix-sizes")
    targets = stored(source_targets(docs), "mix-targets")
    rate = F.least(F.lit(float(MOST)), F.col("target") / F.col("source_size"))
    whole = F.floor(F.when(F.col("size") > 0, rate).otherwise(0) + _SETTLED)
    facts = targets.withColumnRenamed("source", "_source")
    rows = docs.join(facts, F.col("source").eqNullSafe(F.col("_source"))).select(
        *also, "doc_id", "source", "size", "source_size", "target", "source_no", whole.alias("whole"),
        F.greatest(F.when(F.col("size") > 0, rate - whole).otherwise(0), F.lit(0)).cast("double").alias("part"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("docs") / GROUP)).alias("group_no"),
    )
    groups = -(-(targets.agg(F.max("docs")).first()[0] or 0) // GROUP)
    is_open = (F.col("part") > 0) & (F.col("part") < 1)
    done, level = [], 0
    while True:
        last = groups <= 1
        met = rows.filter(is_open).groupBy("source_no", "group_no").applyInPandas(_meeting(seed, level, last), rows.schema)
        done.append(rows.filter(~is_open))
        if last:
            done.append(met)
            break
        rows = stored(met, "mix-level").withColumn("group_no", F.floor(F.col("group_no") / GROUP))
        groups, level = -(-groups // GROUP), level + 1
    settled = done[0]
    for more in done[1:]:
        settled = settled.unionByName(more)
    copies = (F.col("whole") + F.col("part")).cast("int")
    return settled.select(*also, "doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def word_count(text="text"):
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix by words takes of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count().alias("size"))
    return mix(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def repeated_to_mix(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix by words takes it, columns as they came.

    Rows of one id, or of none, are documents of their own.  Equal ones share what the mix takes of them evenly."""
    content = F.xxhash64("doc_id", "text", "source").alias("_content")
    sizes = docs.select(content, F.xxhash64("doc_id", "text").alias("doc_id"), "source", word_count().alias("size"))
    taken = mix(sizes, also=("_content",)).groupBy("_content").agg(F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_rows"))
    rows = docs.withColumn("_content", content).join(taken.filter("_copies > 0"), "_content")
    rows = rows.withColumn("_turn", F.row_number().over(Window.partitionBy("_content").orderBy("_content")))
    times = F.expr("_copies div _rows + CAST(_turn <= _copies % _rows AS INT)")
    return rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select(*docs.columns)
