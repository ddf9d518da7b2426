"""Exact duplicates by progressive refinement: length, then the first characters,
then the full hash.

Each step looks only at rows whose group of the step before has company, so
full contents are hashed only where a copy is still possible.  The lists of
groups that still have company hold one row per group; Spark broadcasts them
while they are small and shuffles beyond that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.members import set_apart
from lendscope.llm.tables import read_table, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HEAD_CHARS = 64


def ascii_lower(text: Column) -> Column:
    """Null counts as empty; only A-Z change case."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def digest(text: Column) -> Column:
    return F.sha2(ascii_lower(text), 256)


def _size_and_head(text: Column) -> tuple[Column, Column]:
    text = F.coalesce(text, F.lit(""))
    return F.octet_length(text).alias("_bytes"), F.xxhash64(ascii_lower(F.substring(text, 1, HEAD_CHARS))).alias("_head")


def _shared_heads(rows: DataFrame) -> DataFrame:
    """The ``_bytes`` and ``_head`` that several rows have."""
    shared = F.col("count") > 1
    lengths = stored(rows.groupBy("_bytes").count().filter(shared).select("_bytes"), "copy-lengths")
    return stored(
        rows.select("_bytes", "_head").join(lengths, "_bytes", "left_semi")
        .groupBy("_bytes", "_head").count().filter(shared).select("_bytes", "_head"),
        "copy-heads",
    )


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per group of two or more equal texts: ``text_sha256``, ``keep_id``
    (the largest id) and ``group_size``.

    Texts are equal when identical after lower-casing A-Z.  Null texts equal
    empty ones; an empty table gives no groups.  Rows repeated under one id
    each count in ``group_size``.
    """
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("_id"), *_size_and_head(text), text.alias("_text"))
    full = rows.join(_shared_heads(rows), ["_bytes", "_head"], "left_semi").select("_id", digest(F.col("_text")).alias("text_sha256"))
    groups = full.groupBy("text_sha256").agg(F.max("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return stored(groups.filter(F.col("group_size") > 1), "copy-groups")


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one of the largest id, columns as they came.

    Of rows that repeat this id too, any one stays.  Only texts that may have a
    copy are shuffled, one of each from every task.
    """
    size_and_head = _size_and_head(F.col(text_col))
    heads = _shared_heads(docs.select(*size_and_head)).select(F.xxhash64("_bytes", "_head"))
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    alone, others = set_apart(rows, F.xxhash64(*size_and_head), heads)
    last = F.max_by(F.struct(*docs.columns), F.struct(id_col, "_row")).alias("_last")
    kept = others.groupBy(digest(F.col(text_col)).alias("_sha256")).agg(last).select("_last.*")
    return alone.select(*docs.columns).unionByName(kept)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts: which row stays, how many
    there are, and the hash of its text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rows = docs.select("doc_id", digest(F.col("text")).alias("text_sha256"))
    return rows.join(copy_groups(docs), "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
