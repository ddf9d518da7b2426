"""Warehouse signals from the repayment event stream.

``collections`` lands some events twice, identical in every column; those
count once.  One loan can carry a tenth of all events, so everything here is
an aggregation that Spark combines map-side per loan and day, and joins of
events to the loan tables are salted for hot loans (``operators.skew``).

The warehouse stores the repayment rate in percent; an event without reported
sales (GMV) is estimated as repayment / (rate / 100).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions import utc_date, utc_day_start
from lendscope.operators.ranking import rank_within
from lendscope.operators.skew import hot_keys, salted_join
from lendscope.policy import DEFAULT_POLICY, LIVE_STATUSES, Policy
from lendscope.schemas import MONEY

COLLECTION_COLUMNS = (
    "financing_id",
    "collected_at",
    "repayment_amount",
    "remaining_balance",
    "gmv_reported",
    "received_at",
)


def distinct_events(collections: DataFrame) -> DataFrame:
    """Each delivered event once (redeliveries are identical rows)."""
    return collections.select(*COLLECTION_COLUMNS).distinct()


def events_until(collections: DataFrame, as_of: dt.date) -> DataFrame:
    """Events collected up to the end of the report date (UTC)."""
    return collections.filter(F.col("collected_at") < utc_day_start(as_of + dt.timedelta(days=1)))


def effective_gmv_expr() -> Column:
    """Reported GMV, else repayment / (rate_pct / 100); NULL on a NULL or zero rate."""
    estimated = F.try_divide(F.col("repayment_amount") * 100, F.nullif(F.col("rate_pct"), F.lit(0)))
    return F.coalesce(F.col("gmv_reported"), estimated).cast("double")


def with_rate(
    events: DataFrame, wh_financings: DataFrame, how: str = "left", hot: DataFrame | None = None
) -> DataFrame:
    loans = wh_financings.select("financing_id", F.col("repayment_rate_pct").alias("rate_pct"))
    return salted_join(events, loans, "financing_id", how, hot=hot)


def effective_gmv(collections: DataFrame, wh_financings: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    ev = with_rate(distinct_events(collections), wh_financings, hot=hot)
    eff = effective_gmv_expr()
    return ev.select(
        *COLLECTION_COLUMNS[:3],
        "gmv_reported",
        "received_at",
        eff.alias("effective_gmv"),
        (F.col("gmv_reported").isNull() & eff.isNotNull()).alias("is_estimated"),
    )


def hot_loans(collections: DataFrame) -> DataFrame:
    """Loans with more raw events than one task should take, counted on the
    loan id column alone (an upper bound of their distinct events)."""
    return hot_keys(collections.select("financing_id"), "financing_id")


def loan_event_stats(
    events: DataFrame,
    wh_financings: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    hot: DataFrame | None = None,
) -> DataFrame:
    """One pass over a loan's distinct events for both the post-credit GMV
    windows and the repayment health.

    Windows use events at or after disbursement (``created_at``): effective
    GMV within 30 and 90 days, active UTC days, any reported GMV.  Health uses
    all events: count, mean attainment of the weekly instalment, sample
    standard deviation over mean, and the last ISO week and date with a
    payment of at least 90% of the instalment.
    """
    loans = wh_financings.select(
        "financing_id",
        "partner_id",
        F.col("repayment_rate_pct").alias("rate_pct"),
        F.col("created_at").alias("_start"),
        F.try_divide(
            F.col("total_repayment_amount").cast("decimal(24,6)"), F.nullif(F.col("expected_weeks"), F.lit(0))
        ).alias("_inst"),
    )
    ev = salted_join(events, loans, "financing_id", hot=hot)
    post = F.col("collected_at") >= F.col("_start")
    eff = effective_gmv_expr()
    day = utc_date(F.col("collected_at"))
    amount = F.col("repayment_amount")
    healthy = amount >= F.lit(policy.healthy_payment_share).cast("decimal(4,2)") * F.col("_inst")

    def within(days: int) -> Column:
        return F.sum(F.when(post & (F.col("collected_at") <= F.col("_start") + F.make_dt_interval(F.lit(days))), eff))

    agg = ev.groupBy("financing_id", "partner_id").agg(
        F.count_if(post).alias("post_events"),
        within(policy.first_window_days).alias("gmv_30d"),
        within(90).alias("gmv_90d"),
        F.count_distinct(F.when(post, day)).alias("active_days"),
        F.bool_or(post & F.col("gmv_reported").isNotNull()).alias("has_direct_gmv"),
        F.count(F.lit(1)).alias("events"),
        F.avg(F.try_divide(amount.cast("double"), F.col("_inst").cast("double")) * 100).alias("attainment_pct"),
        F.stddev_samp(amount.cast("double")).alias("_sd"),
        F.avg(amount.cast("double")).alias("_mean"),
        F.max(F.when(healthy, F.weekofyear(day))).alias("last_healthy_week"),
        F.max(F.when(healthy, day)).alias("last_healthy_date"),
    )
    cv = F.try_divide(F.col("_sd"), F.nullif(F.col("_mean"), F.lit(0.0)))
    band = (
        F.when(cv < policy.consistency_high_below, F.lit("high"))
        .when(cv < policy.consistency_medium_below, F.lit("medium"))
        .otherwise(F.lit("low"))
    )
    return agg.withColumn("consistency", band).drop("_sd", "_mean")


def gmv_post_windows(
    events: DataFrame, wh_financings: DataFrame, policy: Policy = DEFAULT_POLICY, hot: DataFrame | None = None
) -> DataFrame:
    """Per loan with events at or after disbursement: effective GMV in the
    first 30 and 90 days, active days and whether any event carried reported GMV."""
    stats = loan_event_stats(events, wh_financings, policy, hot)
    return stats.filter(F.col("post_events") > 0).select(
        "financing_id", "partner_id", "gmv_30d", "gmv_90d", "active_days", "has_direct_gmv"
    )


def repayment_health(
    events: DataFrame, wh_financings: DataFrame, policy: Policy = DEFAULT_POLICY, hot: DataFrame | None = None
) -> DataFrame:
    """Per loan with events: events, mean attainment of the weekly instalment,
    consistency band and the last ISO week (and date) with a healthy payment."""
    stats = loan_event_stats(events, wh_financings, policy, hot)
    return stats.select(
        "financing_id", "events", "attainment_pct", "consistency", "last_healthy_week", "last_healthy_date"
    )


def latest_partner_rate(partner_config: DataFrame) -> DataFrame:
    """Configured rate per partner: the latest ``updated_at``, ties to the higher rate."""
    return partner_config.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("config_rows"),
        F.max_by("rev_share_rate", F.struct("updated_at", "rev_share_rate")).alias("rate"),
    )


def partner_revenue(wh_financings: DataFrame, partner_config: DataFrame) -> DataFrame:
    """Disbursed amount times the partner's configured rate, per warehouse loan.

    The configuration has one row per partner (or a few), so it is broadcast.
    """
    rates = F.broadcast(latest_partner_rate(partner_config).select("partner_id", "rate"))
    j = wh_financings.join(rates, "partner_id", "left")
    return j.select(
        "financing_id",
        "partner_id",
        "rate",
        F.round(F.col("disbursed_amount") * F.col("rate"), 2).cast(MONEY).alias("partner_revenue"),
    )


def recent_live_loans(wh_financings: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    start = utc_day_start(as_of - dt.timedelta(days=policy.lookback_days))
    end = utc_day_start(as_of + dt.timedelta(days=1))
    return wh_financings.filter(
        F.col("status").isin(*LIVE_STATUSES) & (F.col("created_at") >= start) & (F.col("created_at") < end)
    )


def pre_credit_baseline(
    wh_financings: DataFrame, profiles: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    from lendscope.operators.leads import distinct_profiles

    loans = recent_live_loans(wh_financings, as_of, policy)
    p = distinct_profiles(profiles).select(
        "partner_id", "external_merchant_id", "gmv_last_30d", "gmv_last_90d", "gmv_last_180d", "gmv_avg_monthly"
    )
    j = loans.join(p, ["partner_id", "external_merchant_id"])
    return j.select(
        "financing_id",
        "partner_id",
        F.col("external_merchant_id").alias("merchant_id"),
        "gmv_last_30d",
        "gmv_last_90d",
        "gmv_last_180d",
        "gmv_avg_monthly",
    )


def merchant_signals(
    wh_financings: DataFrame,
    profiles: DataFrame,
    collections: DataFrame,
    partner_config: DataFrame,
    as_of: dt.date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Signal row per recent live warehouse loan, ranked within the partner by
    uplift against the monthly average (NULLs first)."""
    from lendscope.operators.leads import distinct_profiles

    loans = recent_live_loans(wh_financings, as_of, policy)
    raw = events_until(collections, as_of)
    events = distinct_events(raw.join(loans.select("financing_id"), "financing_id", "left_semi"))
    stats = loan_event_stats(events, loans, policy, hot=hot_loans(raw)).filter(F.col("post_events") > 0)
    revenue = partner_revenue(loans, partner_config).select("financing_id", "partner_revenue")
    p = distinct_profiles(profiles).select(
        "partner_id",
        "external_merchant_id",
        F.col("name").alias("merchant_name"),
        "segment",
        "gmv_avg_monthly",
        "gmv_last_30d",
    )
    j = (
        loans.select("financing_id", "partner_id", "external_merchant_id", "disbursed_amount")
        .join(p, ["partner_id", "external_merchant_id"])
        .join(stats.drop("partner_id"), "financing_id")
        .join(revenue, "financing_id")
    )
    g90 = F.col("gmv_post_90d")

    def uplift(num: Column, base: Column) -> Column:
        return F.round((F.try_divide(num, F.nullif(base.cast("double"), F.lit(0.0))) - 1) * 100, 1)

    out = j.select(
        "partner_id",
        "financing_id",
        F.col("external_merchant_id").alias("merchant_id"),
        "merchant_name",
        "segment",
        "disbursed_amount",
        "gmv_avg_monthly",
        "gmv_last_30d",
        F.col("gmv_30d").alias("gmv_post_30d"),
        F.col("gmv_90d").alias("gmv_post_90d"),
        "attainment_pct",
        "consistency",
        "last_healthy_week",
        "partner_revenue",
    )
    out = out.withColumns(
        {
            "uplift_30d_pct": uplift(g90, F.col("gmv_last_30d")),
            "uplift_avg_pct": uplift(g90 / 3, F.col("gmv_avg_monthly")),
        }
    )
    return rank_within(
        out,
        ["partner_id"],
        [F.col("uplift_avg_pct").desc_nulls_first(), F.col("financing_id").asc()],
        "signal_rank",
    )


def collection_daily_activity(collections: DataFrame) -> DataFrame:
    """Per loan and UTC day: deliveries, distinct events, amount and late arrivals."""
    copies = collections.groupBy(*COLLECTION_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    late = F.col("received_at") > F.col("collected_at") + F.make_dt_interval(F.lit(0), F.lit(24))
    return copies.groupBy("financing_id", utc_date(F.col("collected_at")).alias("day")).agg(
        F.sum("_copies").alias("events"),
        F.count(F.lit(1)).alias("distinct_events"),
        F.sum("repayment_amount").cast(MONEY).alias("collected"),
        F.count_if(late).alias("late_events"),
    )
