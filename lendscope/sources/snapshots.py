"""Versioned table snapshots.

Parquet tables do not take in-place updates, and a job must never overwrite a
folder it is reading.  Every publish therefore writes a complete new snapshot
under a fresh folder of the shared work root and returns its path; readers
switch to it afterwards.  Small reports (row counts per step or reason) are
written next to the snapshot they describe.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from lendscope.session import new_run_dir

log = logging.getLogger(__name__)


def write_snapshot(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    path = new_run_dir(df.sparkSession, f"snapshots/{table}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_snapshot(spark, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_report(report: DataFrame, snapshot_path: str, name: str) -> DataFrame:
    """Write a small report table beside a snapshot, log it and return it read back."""
    path = f"{snapshot_path.rstrip('/')}_{name}"
    report.coalesce(1).write.mode("errorifexists").json(path)
    out = report.sparkSession.read.schema(report.schema).json(path)
    for row in out.collect():
        log.info("%s %s: %s", snapshot_path, name, row.asDict())
    return out
