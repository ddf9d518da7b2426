"""Shards cut from a Hilbert curve over several metadata columns.

Each column is quantised to equal-depth cells; the cells are one point per row
and the Hilbert curve visits neighbouring points one after another.  Runs of
the curve make shards in which every column spans a narrow range, so a reader
that filters on any of them skips most files by their statistics.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lendscope.llm.tables import numbered, read_table

BITS = 5  # 32 cells per column


def curve_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of ``points`` (cells of 0 to 2**bits - 1).

    Works from the top bit down: each axis whose bit is set inverts the lower
    bits of the first axis, any other swaps them with it; the Gray code of the
    bits that remain, read across the axes, is the index.
    """
    x = points.T.astype(np.int64).copy()
    axes = len(x)
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for a in range(axes):
            is_set = (x[a] & bit) != 0
            swap = np.where(is_set, 0, (x[0] ^ x[a]) & low)
            x[0] ^= np.where(is_set, low, swap)
            x[a] ^= swap
    for a in range(1, axes):
        x[a] ^= x[a - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for a in range(axes):
            index = (index << 1) | (((x[a] ^ flip) >> level) & 1)
    return index


def _text_cells(df: DataFrame, column: str, bits: int) -> DataFrame:
    """``df`` with ``_cell_<column>``: the values' order, cut into equal runs of distinct values; null is 0."""
    values = df.select(column).distinct().filter(F.col(column).isNotNull())
    placed, n = numbered(values, [column], "shard-values")
    cell = F.floor(F.col("position") * (1 << bits) / max(n, 1)).cast("int")
    cells = placed.select(column, cell.alias(f"_cell_{column}"))
    return df.join(cells, column, "left").fillna(0, [f"_cell_{column}"])


def _number_cells(df: DataFrame, column: str, bits: int) -> DataFrame:
    cuts = df.agg(F.percentile_approx(column, [i / (1 << bits) for i in range(1, 1 << bits)], 10_000)).first()[0]
    above = [F.when(F.col(column) > c, 1).otherwise(0) for c in cuts or []]
    return df.withColumn(f"_cell_{column}", sum(above, F.lit(0)))


def hilbert_shards(
    df: DataFrame, text_columns: list[str], number_columns: list[str], tie_columns: list[str], shards: int, bits: int = BITS
) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the gapless place within the shard.

    Shards are runs of equal length, at most one row apart, of the curve over
    the text and number columns; ``tie_columns`` order rows of one cell.  Nulls
    share the lowest cell, a table with fewer rows than shards leaves some
    shards empty, and repeated rows are placed one by one.
    """
    wanted, columns = df.columns, text_columns + number_columns
    for c in text_columns:
        df = _text_cells(df, c, bits)
    for c in number_columns:
        df = _number_cells(df, c, bits)

    @pandas_udf("long")
    def index(cells: pd.DataFrame) -> pd.Series:
        return pd.Series(curve_index(cells.to_numpy(), bits))

    df = df.withColumn("_curve", index(F.struct(*[F.col(f"_cell_{c}") for c in columns])))
    placed, n = numbered(df.select("_curve", *wanted), ["_curve", *tie_columns], "shard-order")
    shard = F.expr(f"position * {shards} div {max(n, 1)}")
    first = F.expr(f"(shard * {n} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("position") - first).select(*wanted, "shard", "slot")


def write_shards(placed: DataFrame, path: str) -> None:
    """One folder per shard, its rows in slot order."""
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document, along a curve over source, language and size."""
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = hilbert_shards(docs, ["source", "lang"], ["size"], ["text_crc32", "doc_id"], shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
