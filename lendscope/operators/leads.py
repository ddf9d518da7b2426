"""Lead scoring of profiled merchants against the ideal-customer floors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.text import norm_label
from lendscope.operators.ranking import top_k_within
from lendscope.policy import DEFAULT_POLICY, Policy


def distinct_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles loaded more than once are identical copies; keep one."""
    return profiles.dropDuplicates(["partner_id", "external_merchant_id"])


def lead_score(policy: Policy = DEFAULT_POLICY) -> Column:
    """Number of the eight floors a profile meets; a NULL value fails its floor."""
    floors = [
        F.col("months_on_platform") >= policy.lead_months_min,
        F.col("gmv_avg_monthly") >= policy.lead_monthly_sales_min,
        F.col("gmv_trend_coefficient") >= policy.lead_trend_min,
        F.col("refund_rate") <= policy.lead_refund_max,
        F.col("customer_rating") >= policy.lead_rating_min,
        F.col("avg_monthly_txn_count") >= policy.lead_orders_min,
        F.col("active_listings") >= policy.lead_listings_min,
        norm_label(F.col("segment")).isin(*policy.lead_segments),
    ]
    total = F.lit(0)
    for f in floors:
        total = total + F.coalesce(f, F.lit(False)).cast("int")
    return total


def lead_scores(profiles: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    scored = distinct_profiles(profiles).withColumn("score", lead_score(policy))
    return scored.select(
        "partner_id",
        F.col("external_merchant_id").alias("merchant_id"),
        "score",
        (F.col("score") >= policy.lead_min_score).alias("is_lead"),
    )


def lookalike_leads(
    profiles: DataFrame,
    applications: DataFrame,
    financings: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Best-scored profiled merchants per partner that never applied or borrowed."""
    # distinct ids first: a placeholder id repeated on many applications would
    # otherwise pile onto one join task
    applied = (
        applications.select(F.col("merchant_id").alias("external_merchant_id"))
        .filter(F.col("external_merchant_id").isNotNull())
        .distinct()
    )
    borrowed = financings.select(F.col("merchant_id").alias("external_merchant_id")).distinct()
    cands = (
        distinct_profiles(profiles)
        .join(applied, "external_merchant_id", "left_anti")
        .join(borrowed, "external_merchant_id", "left_anti")
        .withColumn("score", lead_score(policy))
    )
    ranked = top_k_within(
        cands,
        ["partner_id"],
        [F.col("score").desc(), F.col("gmv_avg_monthly").desc_nulls_last(), F.col("external_merchant_id").asc()],
        "lead_rank",
        policy.lookalike_k,
    )
    return ranked.select(
        "partner_id",
        "lead_rank",
        F.col("external_merchant_id").alias("merchant_id"),
        "score",
        "gmv_avg_monthly",
    )
