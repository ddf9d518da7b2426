"""Warehouse signal jobs over the repayment event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators import signals as s
from lendscope.plans.book import Book
from lendscope.policy import DEFAULT_POLICY, Policy


def effective_gmv(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Sales behind each distinct collection event, reported or estimated."""
    b = Book(spark, tables_dir, as_of, policy)
    return s.effective_gmv(b.t.collections, b.t.wh_financings, hot=s.hot_loans(b.t.collections))


def gmv_post_windows(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Effective GMV in the first 30 and 90 days of each warehouse loan."""
    b = Book(spark, tables_dir, as_of, policy)
    c = b.t.collections
    return s.gmv_post_windows(s.distinct_events(c), b.t.wh_financings, policy, hot=s.hot_loans(c))


def loan_repayment_health(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Attainment, consistency band and last healthy week per warehouse loan."""
    b = Book(spark, tables_dir, as_of, policy)
    c = b.t.collections
    return s.repayment_health(s.distinct_events(c), b.t.wh_financings, policy, hot=s.hot_loans(c))


def partner_revenue(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Partner revenue per warehouse loan at the configured rate."""
    b = Book(spark, tables_dir, as_of, policy)
    return s.partner_revenue(b.t.wh_financings, b.t.partner_config)


def pre_credit_baseline(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Recent live warehouse loans with the pre-credit GMV baselines of their profile."""
    b = Book(spark, tables_dir, as_of, policy)
    return s.pre_credit_baseline(b.t.wh_financings, b.t.merchant_profiles, b.as_of, policy)


def merchant_signals(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Signal row per recent live warehouse loan, ranked by uplift."""
    b = Book(spark, tables_dir, as_of, policy)
    return s.merchant_signals(
        b.t.wh_financings, b.t.merchant_profiles, b.t.collections, b.t.partner_config, b.as_of, policy
    )


def collection_daily_activity(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Deliveries, distinct events, amount and late arrivals per loan and day."""
    b = Book(spark, tables_dir, as_of, policy)
    return s.collection_daily_activity(b.t.collections)
