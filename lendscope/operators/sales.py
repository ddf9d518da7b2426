"""The daily sales feed as a ledger: one valid row per merchant-day.

The feed lands the same merchant-day again later under a new id, sometimes
with another amount; the first arrival is the valid one.  First arrival means
the earliest ``created_at`` (a NULL arrival time sorts last), then the lowest
``id``.

Rows per merchant are bounded by the number of calendar days, so the feed is
hash-partitioned by ``merchant_id`` alone: the window below is satisfied by
that partitioning and later joins on ``merchant_id`` reuse it instead of
shuffling the feed again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def arrival_order():
    return [F.col("created_at").asc_nulls_last(), F.col("id").asc()]


def first_arrival(sales: DataFrame, keys: tuple[str, ...] = ("merchant_id", "sale_date")) -> DataFrame:
    """Keep the first arrival of each merchant-day (or of each ``keys`` value)."""
    w = Window.partitionBy(*keys).orderBy(*arrival_order())
    return (
        sales.repartition("merchant_id")
        .withColumn("_arrival", F.row_number().over(w))
        .filter(F.col("_arrival") == 1)
        .drop("_arrival")
    )


def sales_until(sales: DataFrame, as_of: dt.date, start: dt.date | None = None) -> DataFrame:
    """Sales dated up to ``as_of`` (and from ``start``); rows dated later are
    backfills the report date must not see."""
    cond = F.col("sale_date") <= F.lit(as_of)
    if start is not None:
        cond = cond & (F.col("sale_date") >= F.lit(start))
    return sales.filter(cond)


def ledger(sales: DataFrame, as_of: dt.date, start: dt.date | None = None) -> DataFrame:
    """First-arrival sales rows dated from ``start`` to ``as_of``.

    Filtering dates before deduplicating is exact because the date is part of
    the merchant-day key, and it lets the date filter reach the Parquet scan.
    """
    return first_arrival(sales_until(sales, as_of, start))
