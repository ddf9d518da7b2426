"""Joins of a fact table to a one-row-per-key table when a few keys hold a
large share of the facts (one loan can carry a tenth of all repayment events).

A sort-merge join sends every row of a key to one task, and AQE only splits a
skewed join partition when no extra shuffle follows, which is not the case
when the join feeds an aggregation on the same key.  ``salted_join`` therefore
finds the hot keys with a map-side combined count, spreads their facts over
``salts`` sub-keys, and replicates only the hot keys' dimension rows.  The hot
key list is at most ``rows / hot_rows`` long, which bounds the broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_ROWS = 5_000_000
SALTS = 64


def hot_keys(facts: DataFrame, key: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    return facts.groupBy(key).count().filter(F.col("count") > hot_rows).select(key, F.lit(True).alias("_hot"))


def salted_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    hot_rows: int = HOT_ROWS,
    salts: int = SALTS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """``facts.join(dim, key, how)`` with hot keys spread over ``salts`` tasks.
    ``dim`` must hold at most one row per key; ``how`` is inner or left.
    ``hot`` may be given (from ``hot_keys`` over a cheaper superset of the
    facts, e.g. the raw table before deduplication) to avoid counting twice."""
    hot = F.broadcast(hot if hot is not None else hot_keys(facts, key, hot_rows))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(salts))
    f = facts.join(hot, key, "left").withColumn(
        "_salt", F.when(F.col("_hot"), spread).otherwise(F.lit(0)).cast("int")
    ).drop("_hot")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    d = dim.join(hot, key, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    return f.join(d, [key, "_salt"], how).drop("_salt")
