"""Typed scans of the operational and warehouse tables.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``, read with the
declared schema.  Operational columns that the schema gives a default get it
through ``coalesce`` so a NULL reads the same as a missing value.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope import schemas

# Column defaults declared by the operational schema.
OPERATIONAL_DEFAULTS: dict[str, dict[str, object]] = {
    "partners": {"rev_share_rate": "0.025"},
    "financings": {
        "status": "ACTIVE",
        "amount_repaid": "0",
        "is_first_credit": True,
        "total_prior_credits": 0,
    },
    "daily_sales": {"has_direct_gross_sales": False},
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """Path for a file stream source: folders as they are, a single file as a
    glob that matches only itself (stream sources need a folder or a glob)."""
    if os.path.isdir(path) or "://" in path:
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def with_defaults(df: DataFrame, name: str) -> DataFrame:
    defaults = OPERATIONAL_DEFAULTS.get(name)
    if defaults:
        types = {f.name: f.dataType for f in df.schema.fields}
        df = df.withColumns(
            {c: F.coalesce(F.col(c), F.lit(d).cast(types[c])) for c, d in defaults.items()}
        )
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return with_defaults(spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name)), name)


def partner_scope(df: DataFrame, partner_ids) -> DataFrame:
    """Rows of the given partners only; unknown ids simply match nothing.
    Applied right after a scan, the filter is pushed into the Parquet reader."""
    if partner_ids is None:
        return df
    return df.filter(F.col("partner_id").isin(list(partner_ids)))


@dataclass
class Tables:
    """Lazy, typed access to the tables of one folder: ``Tables(spark, d).financings``.

    With ``partner_ids`` every table that carries ``partner_id`` is scoped to
    those partners at the scan.
    """

    spark: SparkSession
    tables_dir: str
    partner_ids: tuple | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            df = read_table(self.spark, self.tables_dir, name)
            if self.partner_ids is not None and "partner_id" in df.columns:
                df = partner_scope(df, self.partner_ids)
            self._cache[name] = df
        return self._cache[name]


def scan_operational(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The five operational tables, typed and with column defaults applied."""
    names = ("partners", "merchants", "financings", "daily_sales", "credit_applications")
    return {n: read_table(spark, tables_dir, n) for n in names}


def scan_warehouse(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The warehouse tables, with the loan rate renamed to say it is a percent
    and the profile merchant key named like the operational one."""
    wh = read_table(spark, tables_dir, "wh_financings")
    profiles = read_table(spark, tables_dir, "merchant_profiles").withColumnRenamed(
        "external_merchant_id", "merchant_id"
    )
    return {
        "wh_financings": wh,
        "merchant_profiles": profiles,
        "collections": read_table(spark, tables_dir, "collections"),
        "partner_config": read_table(spark, tables_dir, "partner_config"),
    }
