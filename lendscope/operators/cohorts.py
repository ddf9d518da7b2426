"""Ideal customer profile (ICP): who the winners were before they took credit.

The cohort of a partner is its top performers, or, when it has none, its live
loans that repay on schedule and grew at least a little.  The first fifteen by
pace define the profile: statistics of eight pre-credit features and the
segment and country mix.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.text import norm_label
from lendscope.operators.portfolio import is_top, months_on_platform
from lendscope.operators.ranking import top_k_within
from lendscope.policy import DEFAULT_POLICY, LIVE_STATUSES, Policy

ICP_FEATURES = (
    "months_on_platform",
    "gross_sales_pre_avg_monthly",
    "gross_sales_trend",
    "refund_rate",
    "customer_rating",
    "avg_monthly_txn_count",
    "active_listings",
    "zero_sales_days_last_90d",
)


def icp_cohort(portfolio: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Top performers per partner, else the fallback cohort; first N by pace.

    One pass over the portfolio: each loan is offered to the top set and/or
    the fallback set, both are cut to N per partner by a limited window
    (applied map-side before the shuffle), and the per-partner choice of set
    is made on that small result.
    """
    top = F.coalesce(is_top(policy), F.lit(False))
    fallback = F.coalesce(
        F.col("status").isin(*LIVE_STATUSES)
        & (F.col("repayment_pace") >= policy.icp_fallback_pace_min)
        & (F.col("sales_uplift_pct") >= policy.icp_fallback_uplift_min),
        F.lit(False),
    )
    sets = F.filter(
        F.array(F.when(top, F.lit("top")), F.when(fallback, F.lit("fallback"))), lambda x: x.isNotNull()
    )
    offered = portfolio.withColumn("_set", F.explode(sets))
    ranked = top_k_within(
        offered,
        ["partner_id", "_set"],
        [F.col("repayment_pace").desc(), F.col("financing_id").asc()],
        "cohort_rank",
        policy.icp_cohort_size,
    )
    # at most 2N rows per partner remain, so a window over the partner is bounded
    ranked = ranked.withColumn(
        "_has_top", F.bool_or(F.col("_set") == "top").over(Window.partitionBy("partner_id"))
    )
    chosen = ranked.filter(F.col("_set") == F.when(F.col("_has_top"), F.lit("top")).otherwise(F.lit("fallback")))
    return chosen.withColumn("is_fallback", ~F.col("_has_top")).drop("_set", "_has_top")


def cohort_profiles(cohort: DataFrame, merchants: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Cohort rows with the merchant's pre-credit profile attached."""
    m = merchants.select(
        "merchant_id",
        F.col("segment").alias("m_segment"),
        "country",
        months_on_platform(as_of, policy).alias("months_on_platform"),
        "gross_sales_trend",
        "refund_rate",
        "customer_rating",
        "avg_monthly_txn_count",
        "active_listings",
        "zero_sales_days_last_90d",
    )
    return cohort.join(m, "merchant_id")


def icp_profile(profiles: DataFrame) -> DataFrame:
    """Count, min, median, mean and max of each feature over the cohort's non-NULL values."""
    values = profiles.select(
        "partner_id", *[F.col(c).cast("double").alias(c) for c in ICP_FEATURES]
    ).unpivot(["partner_id"], list(ICP_FEATURES), "feature", "value")
    return values.groupBy("partner_id", "feature").agg(
        F.count("value").alias("n"),
        F.min("value").alias("min_value"),
        F.median("value").alias("median_value"),
        F.avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
    )


def icp_category_shares(profiles: DataFrame) -> DataFrame:
    """Segment and country mix of each cohort, case and blanks ignored."""
    sized = profiles.select(
        "partner_id",
        F.stack(
            F.lit(2),
            F.lit("segment"),
            norm_label(F.col("m_segment")),
            F.lit("country"),
            norm_label(F.col("country")),
        ).alias("attribute", "value"),
    )
    counts = sized.groupBy("partner_id", "attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    # every cohort row has one value per attribute, so the values' counts add
    # up to the cohort size; the window holds at most one row per cohort row
    counts = counts.withColumn("_size", F.sum("n").over(Window.partitionBy("partner_id", "attribute")))
    return counts.select(
        "partner_id",
        "attribute",
        "value",
        "n",
        F.round(F.col("n").cast("decimal(20,0)") / F.col("_size"), 3).cast("double").alias("share"),
    )
