"""Partner KPI jobs for a report date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators import kpis as k
from lendscope.plans.book import Book
from lendscope.policy import DEFAULT_POLICY, Policy


def partner_snapshot(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One KPI row per partner: revenue share, funnel, active loans, the
    week's sellers, sales and consistency, top denial reasons."""
    b = Book(spark, tables_dir, as_of, policy)
    return k.partner_snapshot(
        b.t.partners, b.t.financings, b.t.credit_applications, b.ledger_week, b.as_of, policy
    )


def revenue_share_total(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Revenue share earned on live loans per partner."""
    b = Book(spark, tables_dir, as_of, policy)
    return k.revenue_share_total(b.t.partners, b.t.financings)


def application_funnel(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """All-time application funnel per partner up to the report date."""
    b = Book(spark, tables_dir, as_of, policy)
    return k.application_funnel(b.t.partners, b.t.credit_applications, b.as_of)


def denial_reason_counts(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Denied applications per partner and reason."""
    b = Book(spark, tables_dir, as_of, policy)
    return k.denial_reason_counts(b.t.credit_applications, b.as_of)


def top_denial_reasons(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Most frequent denial reasons of each partner, ranked."""
    b = Book(spark, tables_dir, as_of, policy)
    return k.top_denial_reasons(b.t.credit_applications, b.as_of, policy).select(
        "partner_id", "reason_rank", "denial_reason", "n"
    )


def active_loan_count(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """ACTIVE loans per partner, reported as active merchants."""
    b = Book(spark, tables_dir, as_of, policy)
    return k.active_loan_count(b.t.partners, b.t.financings)


def weekly_sales_totals(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Sellers and gross sales on live loans in the report week per partner."""
    b = Book(spark, tables_dir, as_of, policy)
    rows = k.week_rows(b.ledger_week, b.t.financings)
    return k.weekly_sales_totals(b.t.partners, rows, policy).select(
        "partner_id", "selling_merchants", "weekly_gross_sales"
    )


def weekly_consistency(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Share of active loans whose merchant sold on seven days of the week."""
    b = Book(spark, tables_dir, as_of, policy)
    rows = k.week_rows(b.ledger_week, b.t.financings)
    return k.weekly_consistency(b.t.partners, rows, b.t.financings, policy).select(
        "partner_id", "consistent_merchants", "active_loans", "consistency_pct"
    )


def weekly_originations(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Loans disbursed in the report week and revenue share totals per partner."""
    b = Book(spark, tables_dir, as_of, policy)
    return k.weekly_originations(b.t.partners, b.t.financings, b.as_of, policy)


def weekly_performance(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per merchant selling on a live loan this week: sales, days, uplift, pace, rank."""
    b = Book(spark, tables_dir, as_of, policy)
    return k.weekly_performance(b.t.merchants, b.t.financings, b.ledger_week, policy)


def weekly_sales_history(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """A year of weekly partner sales KPIs in one pass."""
    b = Book(spark, tables_dir, as_of, policy)
    return k.weekly_sales_history(b.t.partners, b.t.daily_sales, b.as_of, policy)


def approx_weekly_sellers(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Approximate distinct sellers per partner and ISO week over all history."""
    b = Book(spark, tables_dir, as_of, policy)
    return k.approx_weekly_sellers(b.t.daily_sales)


def partner_sales_trend(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Week-over-week change of each partner's sellers and gross sales over a year of report weeks."""
    b = Book(spark, tables_dir, as_of, policy)
    return k.partner_sales_trend(k.weekly_sales_history(b.t.partners, b.t.daily_sales, b.as_of, policy))
