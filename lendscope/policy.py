"""Business thresholds and defaults, kept in one frozen object.

Every operator that applies a business rule takes a ``Policy`` so that a team
can tune a threshold for one run without editing code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Report date of the loan-book snapshot the jobs run against unless a caller
# passes another one.
DEFAULT_REPORT_DATE = dt.date(2024, 6, 30)

# The sales ledger begins here; what older loans repaid before is unknown.
LEDGER_START = dt.date(2023, 4, 1)

# Loan statuses.
ACTIVE, PAID, PAUSED = "ACTIVE", "PAID", "PAUSED"
LIVE_STATUSES = (ACTIVE, PAID)

# Application statuses.
APPROVED, DENIED = "APPROVED", "DENIED"


@dataclass(frozen=True)
class Policy:
    # Week window: the report week holds the dates as_of - week_days .. as_of.
    week_days: int = 7
    every_day_min_days: int = 7

    # Portfolio classes.
    risk_pace_below: float = 0.8
    top_pace_min: float = 1.1
    top_uplift_min: float = 25.0
    # Months are counted as 30 days and post-credit sales as 3 months.
    days_per_month: int = 30
    post_credit_months: int = 3
    first_window_days: int = 30

    # ICP cohort: fallback floors when a partner has no top performer.
    icp_fallback_pace_min: float = 0.8
    icp_fallback_uplift_min: float = 5.0
    icp_cohort_size: int = 15

    # Shortlists and top-k cuts.
    report_rows: int = 40
    top_uplift_k: int = 5
    context_k: int = 5
    denial_reasons_k: int = 4
    neutral_shortlist: int = 10
    risk_shortlist: int = 5
    lookalike_k: int = 20
    digest_list_min: int = 3

    # Underwriting floors (checked in this order).
    uw_months_min: int = 10
    uw_monthly_sales_min: float = 5000.0
    uw_refund_max: float = 0.05
    uw_rating_min: float = 4.0
    uw_zero_days_max: int = 8

    # Loan terms for new originations.
    fee_share: str = "0.17"
    new_loan_rate: str = "0.14"
    baseline_30d_factor: str = "0.95"
    baseline_90d_factor: str = "2.9"
    baseline_180d_factor: str = "5.8"

    # Lead score floors.
    lead_months_min: int = 13
    lead_monthly_sales_min: float = 8000.0
    lead_trend_min: float = 0.04
    lead_refund_max: float = 0.03
    lead_rating_min: float = 4.5
    lead_orders_min: int = 240
    lead_listings_min: int = 18
    lead_segments: tuple = ("restaurant", "dark_kitchen")
    lead_min_score: int = 7

    # Warehouse signals.
    lookback_days: int = 90
    healthy_payment_share: float = 0.9
    consistency_high_below: float = 0.2
    consistency_medium_below: float = 0.5

    # Messaging.
    chunk_max_len: int = 1400
    recent_messages: int = 10
    audit_tolerance_pct: float = 10.0

    # History jobs.
    history_weeks: int = 52
    scorecard_months: int = 12

    # Goals of the programme, in percent; lifts are against the value half a year before.
    goal_months_back: int = 6
    goal_approval_lift: float = 15.0
    goal_revenue_lift: float = 20.0
    goal_read_above: float = 80.0
    goal_reply_above: float = 30.0
    goal_wrong_below: float = 1.0

    # Profile defaults for missing values, used by the report view and the
    # portfolio import.
    profile_defaults: dict = field(
        default_factory=lambda: {
            "months_on_platform": 12,
            "active_listings": 20,
            "customer_rating": 4.5,
            "avg_order_size": 35,
            "refund_rate": 0.02,
            "zero_sales_days_last_90d": 3,
            "avg_monthly_txn_count": 280,
            "gross_sales_trend": 0.06,
            "gross_sales_pre_avg_monthly": 8000,
        }
    )


DEFAULT_POLICY = Policy()


def as_date(value) -> dt.date:
    """Accept a ``date``, ``datetime`` or ISO text and return a ``date``."""
    if value is None:
        return DEFAULT_REPORT_DATE
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
