"""JSON documents: partner portfolio uploads, report payloads, chat context
and message history.

Everything is read with a declared schema.  A missing folder reads as an
empty table, so a job that looks for saved context before any was written
sees no rows instead of failing.  Writes keep NULL fields, so a consumer sees
every key of a payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from lendscope import schemas


def write_json(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("partner_id",)) -> str:
    """Write one JSON folder per partition value (a folder per partner by default)."""
    writer = df.write.mode("errorifexists").option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
    return path


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON with a declared schema; an absent path gives an empty table."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def read_portfolio_json(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Partner portfolio documents as JSON, shaped like the ``portfolio_imports``
    table.  By default each file is one document (or an array of documents)
    that may span lines; ``multi_line=False`` reads JSON Lines, one document
    per line."""
    try:
        reader = spark.read.schema(schemas.PORTFOLIO_IMPORTS).option("multiLine", str(multi_line).lower())
        return reader.json(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schemas.PORTFOLIO_IMPORTS)
