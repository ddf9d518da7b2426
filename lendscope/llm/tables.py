"""Stored intermediate tables and exact row positions, shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.session import new_run_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared work root and read back.

    This cuts the lineage: a lost executor costs a re-read, and no later step
    repeats the work or sees rows in another order.
    """
    path = new_run_dir(df.sparkSession, f"llm/{purpose}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list[str | Column], purpose: str) -> tuple[DataFrame, int]:
    """``df`` with ``position``, each row's 0-based place in the whole order, and the row count.

    The rows are range-partitioned and stored in order, so a file holds one run
    of the order and a row's place is the rows of earlier files plus its index
    in its own.  Only one count per file is brought together.  Rows that tie
    get consecutive places in an arbitrary, but stored, order.
    """
    runs = stored(df.repartitionByRange(*order).sortWithinPartitions(*order), purpose)
    placed = runs.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    part = F.regexp_extract("_file", r"part-(\d+)", 1).cast("long")
    earlier = Window.orderBy(part, "_file").rowsBetween(Window.unboundedPreceding, -1)
    files = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    total = files.agg(F.sum("_rows")).first()[0] or 0
    starts = files.select("_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    out = placed.join(F.broadcast(starts), "_file")
    return out.withColumn("position", F.col("_start") + F.col("_row")).drop("_file", "_row", "_start"), total
