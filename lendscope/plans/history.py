"""Jobs over the book's past: class movements, KPI trends and repayment curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators import history as h
from lendscope.plans.book import Book
from lendscope.policy import DEFAULT_POLICY, Policy
from lendscope.sources.snapshots import read_snapshot, write_snapshot


def class_movements(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Loans that moved between risk, neutral and top from one weekly report to
    the next.  The classified loans of all report dates are kept, a folder per date."""
    b = Book(spark, tables_dir, as_of, policy)
    history = h.class_history(b.t.merchants, b.t.financings, b.ledger, b.as_of, policy)
    path = write_snapshot(history.hint("rebalance", "report_date"), "class_history", ["report_date"])
    return h.class_movements(read_snapshot(spark, path))


def partner_kpi_trend(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """A year of weekly funnel and consistency KPIs per partner, with their changes."""
    b = Book(spark, tables_dir, as_of, policy)
    return h.partner_kpi_trend(b.t.partners, b.t.credit_applications, b.t.financings, b.ledger, b.as_of, policy)


def repayment_vintages(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Repayment curves of each partner's loans by disbursement month."""
    b = Book(spark, tables_dir, as_of, policy)
    return h.repayment_vintages(b.t.financings, b.ledger, b.as_of, policy)
