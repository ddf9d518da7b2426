"""Data quality and reconciliation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import quality as q
from lendscope.plans.book import Book
from lendscope.policy import DEFAULT_POLICY, Policy
from lendscope.sources.snapshots import read_snapshot, write_report, write_snapshot
from lendscope.sources.tables import scan_operational


def constraint_violations(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Violations of the operational schema's declared rules, per rule."""
    t = scan_operational(spark, tables_dir)
    return q.constraint_violations(
        t["partners"], t["merchants"], t["financings"], t["daily_sales"], t["credit_applications"]
    )


def quarantine_bad_sales(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Validate landed sales rows: failing rows go to a quarantine snapshot with
    the first failed rule, valid rows to a clean ledger snapshot, and the count
    per reason is reported.  Returns the quarantine table."""
    b = Book(spark, tables_dir, as_of, policy)
    checked = q.validate_sales(b.t.daily_sales, b.t.financings, b.as_of).persist()
    try:
        bad_path = write_snapshot(
            checked.filter(F.col("reason").isNotNull()).select("id", "merchant_id", "sale_date", "reason"),
            "sales_quarantine",
        )
        write_snapshot(checked.filter(F.col("reason").isNull()).drop("reason"), "daily_sales_clean")
    finally:
        checked.unpersist()
    bad = read_snapshot(spark, bad_path)
    write_report(bad.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")), bad_path, "counts")
    return bad


def loan_model_drift(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Loans whose operational and warehouse records disagree or exist in one model only."""
    b = Book(spark, tables_dir, as_of, policy)
    return q.loan_model_drift(b.t.financings, b.t.wh_financings)


def balance_reconciliation(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stored repaid amounts against ledger repayments and reported balances."""
    b = Book(spark, tables_dir, as_of, policy)
    return q.balance_reconciliation(b.t.financings, b.ledger, b.t.collections, b.as_of)


def collection_sales_reconciliation(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Repayments in the event stream against the sales ledger, per loan and day."""
    b = Book(spark, tables_dir, as_of, policy)
    return q.collection_sales_reconciliation(b.t.collections, b.t.daily_sales)


def partner_rate_conflicts(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Partners whose rate disagrees with, lacks or repeats a warehouse configuration."""
    b = Book(spark, tables_dir, as_of, policy)
    return q.partner_rate_conflicts(b.t.partners, b.t.partner_config)


def load_summary(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Row counts, distinct keys and trailing-week sales of the operational tables."""
    b = Book(spark, tables_dir, as_of, policy)
    return q.load_summary(scan_operational(spark, tables_dir), b.as_of, policy.week_days)
