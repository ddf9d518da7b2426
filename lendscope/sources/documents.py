"""Partner portfolio documents: one document per partner upload, holding an
array of merchant records.  Records are flattened with their position; per
merchant the latest document wins (then the highest import id, then the first
position), and NULL fields take the documented defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions import dec
from lendscope.policy import ACTIVE, DEFAULT_POLICY, Policy
from lendscope.schemas import MONEY, RATE


def imported_records(imports: DataFrame) -> DataFrame:
    """One row per merchant record, with its document's partner and arrival."""
    return imports.select(
        "import_id",
        "partner_id",
        "received_at",
        F.posexplode("merchants").alias("position", "rec"),
    ).select("import_id", "partner_id", "received_at", "position", "rec.*")


def winning_records(imports: DataFrame) -> DataFrame:
    """Per merchant_id the record of the latest document; an aggregate, so a
    merchant listed in many documents is combined map-side."""
    recs = imported_records(imports).filter(F.col("merchant_id").isNotNull())
    payload = [c for c in recs.columns if c != "merchant_id"]
    pick = F.max_by(
        F.struct(*payload),
        F.struct("received_at", "import_id", (-F.col("position")).alias("_p")),
    )
    return recs.groupBy("merchant_id").agg(pick.alias("_r")).select("merchant_id", "_r.*")


def _default(c: str, policy: Policy, typ: str) -> Column:
    return F.coalesce(F.col(c).cast(typ), F.lit(policy.profile_defaults[c]).cast(typ)).alias(c)


def imported_merchants(winners: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    months = F.coalesce(F.col("months_on_platform"), F.lit(policy.profile_defaults["months_on_platform"]))
    return winners.select(
        "merchant_id",
        "partner_id",
        "merchant_name",
        "segment",
        "country",
        "city",
        "business_type",
        F.date_sub(F.lit(as_of), months * policy.days_per_month).alias("platform_join_date"),
        _default("active_listings", policy, "int"),
        _default("customer_rating", policy, "double"),
        _default("avg_order_size", policy, "decimal(18,2)"),
        _default("refund_rate", policy, "double"),
        _default("zero_sales_days_last_90d", policy, "int"),
        _default("avg_monthly_txn_count", policy, "int"),
        _default("gross_sales_trend", policy, "double"),
        F.to_json("peak_season_months").alias("peak_season_months"),
        F.lit(as_of).alias("created_at"),
    )


def imported_financings(winners: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    def money(c: Column) -> Column:
        return F.round(c.cast("decimal(24,6)"), 2).cast(MONEY)

    avg = F.coalesce(F.col("gross_sales_pre_avg_monthly"), F.lit(policy.profile_defaults["gross_sales_pre_avg_monthly"]))
    avg = avg.cast("decimal(24,6)")
    loan = money(F.col("loan_amount"))
    return winners.select(
        F.concat(F.lit("FIN-"), F.col("merchant_id")).alias("financing_id"),
        "merchant_id",
        "partner_id",
        loan.alias("loan_amount"),
        money(F.col("total_repayment_amount")).alias("total_repayment_amount"),
        money(F.col("amount_repaid")).alias("amount_repaid"),
        F.round(loan * dec(policy.fee_share), 2).cast(MONEY).alias("fixed_fee"),
        F.lit(policy.new_loan_rate).cast(RATE).alias("repayment_rate"),
        F.coalesce(F.col("financing_status"), F.lit(ACTIVE)).alias("status"),
        F.try_to_date(F.col("disbursement_date")).alias("disbursement_date"),
        "expected_days",
        "days_since_disbursement",
        F.coalesce(F.col("is_first_credit"), F.lit(True)).alias("is_first_credit"),
        "total_prior_credits",
        money(F.col("partner_revenue_share")).alias("partner_revenue_share"),
        F.round(avg, 2).cast(MONEY).alias("gross_sales_pre_avg_monthly"),
        F.round(avg * dec(policy.baseline_30d_factor), 2).cast(MONEY).alias("gross_sales_pre_30d"),
        F.round(avg * dec(policy.baseline_90d_factor), 2).cast(MONEY).alias("gross_sales_pre_90d"),
        F.round(avg * dec(policy.baseline_180d_factor), 2).cast(MONEY).alias("gross_sales_pre_180d"),
    )
