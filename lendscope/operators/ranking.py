"""Per-group rankings that stay balanced when one group holds a large share of rows.

``top_k_within`` keeps the first k rows per group with ``row_number``; Spark
applies the limit on each map partition before the shuffle
(``WindowGroupLimit``), so even a group with a third of all rows ships at most
k rows per partition.

``rank_within`` numbers *every* row of its group.  A plain window would send a
whole hot group to one task, so instead the rows are range-partitioned on the
full ordering (Spark samples the key range, so a hot group spreads over many
partitions), numbered by position inside each partition, and each
(group, partition) slice gets the count of the group's rows in earlier
partitions as an offset.  The positioned rows are checkpointed to the shared
checkpoint folder first, so a lost executor cannot renumber them between the
two passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.session import work_root

_POS_BITS = 33


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    rank_col: str,
    k: int,
) -> DataFrame:
    """Rows ranked 1..k within each group; the order must end with a unique key."""
    w = Window.partitionBy(*group_cols).orderBy(*_cols(order_cols))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def rank_within(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column], rank_col: str
) -> DataFrame:
    """1-based position of every row within its group; the order must end with a
    unique key.  Rows with a null group value form a group."""
    spark = df.sparkSession
    work_root(spark)
    ordering = _cols(group_cols) + _cols(order_cols)
    positioned = (
        df.repartitionByRange(*ordering)
        .sortWithinPartitions(*ordering)
        .withColumn("_rk_id", F.monotonically_increasing_id())
        .withColumn("_rk_part", F.shiftright(F.col("_rk_id"), _POS_BITS))
        .withColumn("_rk_pos", F.col("_rk_id").bitwiseAND(F.lit((1 << _POS_BITS) - 1)))
        .drop("_rk_id")
        .checkpoint(eager=True)
    )
    slices = positioned.groupBy(*group_cols, "_rk_part").agg(
        F.min("_rk_pos").alias("_rk_first"), F.count(F.lit(1)).alias("_rk_n")
    )
    before = Window.partitionBy(*group_cols).orderBy("_rk_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slices = slices.withColumn(
        "_rk_offset", F.coalesce(F.sum("_rk_n").over(before), F.lit(0))
    ).drop("_rk_n")
    slices = slices.withColumnsRenamed({c: f"_of_{c}" for c in group_cols}).withColumnRenamed("_rk_part", "_of_part")
    same = positioned["_rk_part"] == slices["_of_part"]
    for c in group_cols:
        same = same & positioned[c].eqNullSafe(slices[f"_of_{c}"])
    rank = F.col("_rk_offset") + F.col("_rk_pos") - F.col("_rk_first") + 1
    return positioned.join(slices, same).select(*df.columns, rank.cast("int").alias(rank_col))
