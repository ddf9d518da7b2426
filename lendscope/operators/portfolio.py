"""The loan portfolio: post-credit sales, repayment pace, sales uplift, classes.

One row per loan (a merchant may hold several).  Post-credit sales are the
merchant's ledger rows from the loan's disbursement date to the report date.
The 30-day figure covers disbursement day plus 30 more dates; the monthly
post-credit average is always the whole post-credit sum over three months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions import ratio
from lendscope.policy import DEFAULT_POLICY, LIVE_STATUSES, PAUSED, Policy
from lendscope.schemas import MONEY
from lendscope.operators.ranking import rank_within, top_k_within

RISK, TOP, NEUTRAL = "risk", "top", "neutral"


def post_credit_totals(financings: DataFrame, ledger_rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per loan with post-credit rows: sales in the first window, all sales,
    selling dates (zero-sales rows included) and whether any was reported directly.

    ``ledger_rows`` must hold one row per merchant-day, so a row count is the
    number of distinct dates.
    """
    loans = financings.select("financing_id", "merchant_id", "disbursement_date")
    rows = ledger_rows.select("merchant_id", "sale_date", "gross_sales", "has_direct_gross_sales")
    post = rows.join(loans, "merchant_id").filter(F.col("sale_date") >= F.col("disbursement_date"))
    first_end = F.date_add(F.col("disbursement_date"), policy.first_window_days)
    return post.groupBy("financing_id", "merchant_id").agg(
        F.sum(F.when(F.col("sale_date") <= first_end, F.col("gross_sales")).otherwise(F.lit(0)))
        .cast(MONEY)
        .alias("sales_30d"),
        F.sum("gross_sales").cast(MONEY).alias("sales_post"),
        F.count(F.lit(1)).alias("sale_days"),
        F.bool_or("has_direct_gross_sales").alias("any_direct"),
    )


def repayment_pace(policy: Policy = DEFAULT_POLICY) -> Column:
    """(repaid per day so far) / (total due per expected day), 2 places; 0
    unless both day counts and the total due are positive."""
    days, expected, total = F.col("days_since_disbursement"), F.col("expected_days"), F.col("total_repayment_amount")
    pace = ratio(F.col("amount_repaid") * expected, days * total, 2)
    ok = (days > 0) & (expected > 0) & (total > 0)
    return F.coalesce(F.when(ok, pace), F.lit(0.0))


def sales_uplift(sales_post: Column, baseline: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Post-credit monthly sales against the pre-credit monthly baseline, in
    percent, 1 place.  A missing or zero baseline counts as 1."""
    b = F.coalesce(F.nullif(baseline, F.lit(0)), F.lit(1))
    months = F.lit(policy.post_credit_months)
    return ratio((sales_post - b * months) * 100, b * months, 1)


def peak_months(text: Column) -> Column:
    """JSON integer array held as text; NULL, empty or malformed text gives []."""
    parsed = F.from_json(text, "array<int>")
    valid = F.when(F.exists(parsed, lambda x: x.isNull()), F.lit(None)).otherwise(parsed)
    return F.coalesce(valid, F.array().cast("array<int>"))


def merchant_portfolio(
    merchants: DataFrame,
    financings: DataFrame,
    ledger_rows: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """One row per loan of a known merchant, any status: profile, terms,
    post-credit sales, repayment pace and sales uplift."""
    totals = post_credit_totals(financings, ledger_rows, policy).drop("merchant_id")
    m = merchants.select(
        "merchant_id",
        "merchant_name",
        "segment",
        F.col("peak_season_months"),
    )
    loans = financings.join(m, "merchant_id").join(totals, "financing_id", "left")
    zero = F.lit(0).cast(MONEY)
    return loans.select(
        "financing_id",
        "partner_id",
        "merchant_id",
        "merchant_name",
        "segment",
        "status",
        "disbursement_date",
        "loan_amount",
        "total_repayment_amount",
        "amount_repaid",
        "gross_sales_pre_avg_monthly",
        F.coalesce("sales_30d", zero).alias("sales_30d_post"),
        F.coalesce("sales_post", zero).alias("sales_post"),
        F.coalesce("sale_days", F.lit(0).cast("bigint")).alias("post_sale_days"),
        F.coalesce("any_direct", F.lit(False)).alias("any_direct"),
        repayment_pace(policy).alias("repayment_pace"),
        sales_uplift(F.coalesce("sales_post", zero), F.col("gross_sales_pre_avg_monthly"), policy).alias(
            "sales_uplift_pct"
        ),
        peak_months(F.col("peak_season_months")).alias("peak_months"),
        # kept for downstream report views; dropped by the public projection
        "expected_days",
        "days_since_disbursement",
        "is_first_credit",
        "total_prior_credits",
        "partner_revenue_share",
    )


PORTFOLIO_COLUMNS = [
    "financing_id",
    "partner_id",
    "merchant_id",
    "merchant_name",
    "segment",
    "status",
    "disbursement_date",
    "loan_amount",
    "total_repayment_amount",
    "amount_repaid",
    "gross_sales_pre_avg_monthly",
    "sales_30d_post",
    "sales_post",
    "post_sale_days",
    "any_direct",
    "repayment_pace",
    "sales_uplift_pct",
    "peak_months",
]


def is_top(policy: Policy = DEFAULT_POLICY) -> Column:
    return (
        (F.col("repayment_pace") >= policy.top_pace_min)
        & F.col("status").isin(*LIVE_STATUSES)
        & (F.col("sales_uplift_pct") >= policy.top_uplift_min)
    )


def loan_class(policy: Policy = DEFAULT_POLICY) -> Column:
    """risk if pace is below the floor or the loan is paused; else top when all
    three top conditions hold; else neutral.  A NULL pace counts as 0."""
    pace = F.coalesce(F.col("repayment_pace"), F.lit(0.0))
    risk = (pace < policy.risk_pace_below) | (F.col("status") == PAUSED)
    return F.when(risk, F.lit(RISK)).when(F.coalesce(is_top(policy), F.lit(False)), F.lit(TOP)).otherwise(F.lit(NEUTRAL))


def classify(portfolio: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return portfolio.withColumn("class", loan_class(policy))


def top_performers(portfolio: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return portfolio.filter(is_top(policy))


def top_by_uplift(portfolio: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    top = top_performers(portfolio, policy)
    return top_k_within(
        top,
        ["partner_id"],
        [F.col("sales_uplift_pct").desc(), F.col("financing_id").asc()],
        "uplift_rank",
        policy.top_uplift_k,
    )


def top_by_pace(portfolio: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return top_k_within(
        portfolio,
        ["partner_id"],
        [F.col("repayment_pace").desc(), F.col("financing_id").asc()],
        "pace_rank",
        policy.report_rows,
    )


def class_shortlists(classified: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every top loan, the ten best-paced neutral loans and the five
    slowest-paying risk loans of each partner.  Only the top class is ranked in full."""
    by_id, fastest = F.col("financing_id").asc(), F.col("repayment_pace").desc()

    def loans(label: str) -> DataFrame:
        return classified.filter(F.col("class") == label)

    top = rank_within(loans(TOP), ["partner_id"], [fastest, by_id], "list_rank")
    neutral = top_k_within(loans(NEUTRAL), ["partner_id"], [fastest, by_id], "list_rank", policy.neutral_shortlist)
    slowest = F.col("repayment_pace").asc()
    risk = top_k_within(loans(RISK), ["partner_id"], [slowest, by_id], "list_rank", policy.risk_shortlist)
    return top.unionByName(neutral).unionByName(risk)


def context_top_performers(portfolio: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The first top performers in pace order, with a credit label."""
    top = top_k_within(
        top_performers(portfolio, policy),
        ["partner_id"],
        [F.col("repayment_pace").desc(), F.col("financing_id").asc()],
        "context_rank",
        policy.context_k,
    )
    label = F.when(F.col("is_first_credit"), F.lit("first credit")).otherwise(
        F.concat(F.lit("repeat x"), (F.col("total_prior_credits") + 1).cast("string"))
    )
    return top.withColumn("credit_label", label)


def portfolio_partition(partners: DataFrame, classified: DataFrame) -> DataFrame:
    """Counts per class for every partner, zeros included."""
    counts = classified.groupBy("partner_id").agg(
        F.count_if(F.col("class") == RISK).alias("risk"),
        F.count_if(F.col("class") == TOP).alias("top"),
        F.count_if(F.col("class") == NEUTRAL).alias("neutral"),
        F.count(F.lit(1)).alias("total"),
    )
    zero = F.lit(0).cast("bigint")
    out = partners.select("partner_id").join(counts, "partner_id", "left")
    out = out.select(
        "partner_id",
        *[F.coalesce(c, zero).alias(c) for c in ("risk", "top", "neutral", "total")],
    )
    return out.withColumn("growth_territory", F.col("top") + F.col("neutral"))


def credit_impact(top: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Baseline and post-credit monthly sums of each partner's top performers."""
    months = policy.post_credit_months
    agg = top.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("top_count"),
        F.sum(F.coalesce("gross_sales_pre_avg_monthly", F.lit(0).cast(MONEY))).cast(MONEY).alias("baseline_sum"),
        F.sum("sales_post").alias("_post_total"),
    )
    agg = agg.withColumn(
        "post_monthly_sum", F.round(F.col("_post_total").cast("decimal(24,4)") / F.lit(months), 2).cast(MONEY)
    ).drop("_post_total")
    agg = agg.withColumn("difference", (F.col("post_monthly_sum") - F.col("baseline_sum")).cast(MONEY))
    larger = F.greatest("baseline_sum", "post_monthly_sum")

    def share(c: str) -> Column:
        return F.coalesce(F.when(larger > 0, F.round(F.col(c) * 100 / larger, 0).cast("int")), F.lit(0))

    return agg.select(
        "partner_id",
        "top_count",
        "baseline_sum",
        "post_monthly_sum",
        "difference",
        F.coalesce(
            F.when(F.col("baseline_sum") > 0, ratio(F.col("difference") * 100, F.col("baseline_sum"), 1)),
            F.lit(0.0),
        ).alias("difference_pct"),
        share("baseline_sum").alias("baseline_share_pct"),
        share("post_monthly_sum").alias("post_share_pct"),
    )


def incremental_revenue(partners: DataFrame, top: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Partner commission on the positive monthly sales growth of its top performers."""
    months = policy.post_credit_months
    growth = F.greatest(
        F.col("sales_post") - F.lit(months) * F.coalesce("gross_sales_pre_avg_monthly", F.lit(0).cast(MONEY)),
        F.lit(0).cast(MONEY),
    )
    per_partner = top.groupBy("partner_id").agg(F.sum(growth).alias("_growth3"))
    out = partners.select("partner_id", "rev_share_rate").join(per_partner, "partner_id", "left")
    value = F.col("_growth3").cast("decimal(28,4)") * F.col("rev_share_rate") / F.lit(months)
    return out.select(
        "partner_id",
        F.coalesce(F.round(value, 2), F.lit(0)).cast(MONEY).alias("incremental_revenue"),
    )


def top_avg_uplift(partners: DataFrame, top: DataFrame) -> DataFrame:
    """Unweighted mean of the rounded uplifts of each partner's top performers."""
    per_partner = top.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("top_count"),
        F.avg(F.col("sales_uplift_pct").cast("decimal(20,1)")).alias("_avg"),
    )
    out = partners.select("partner_id").join(per_partner, "partner_id", "left")
    return out.select(
        "partner_id",
        F.coalesce("top_count", F.lit(0).cast("bigint")).alias("top_count"),
        F.coalesce(F.round("_avg", 1).cast("double"), F.lit(0.0)).alias("avg_uplift_pct"),
    )


def report_profile_view(
    portfolio: DataFrame, merchants: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Profile fields of each portfolio loan as the report and ICP steps see
    them, with the documented defaults for missing values."""
    d = policy.profile_defaults
    m = merchants.select(
        "merchant_id",
        "country",
        "platform_join_date",
        "active_listings",
        "customer_rating",
        "avg_order_size",
        "refund_rate",
        "zero_sales_days_last_90d",
        "avg_monthly_txn_count",
        "gross_sales_trend",
    )
    p = portfolio.select("financing_id", "partner_id", "merchant_id", "segment", "gross_sales_pre_avg_monthly")
    j = p.join(m, "merchant_id")

    def dflt(c: str, t: str) -> Column:
        return F.coalesce(F.col(c), F.lit(d[c]).cast(t)).alias(c)

    return j.select(
        "financing_id",
        "partner_id",
        "merchant_id",
        "segment",
        "country",
        months_on_platform(as_of, policy).alias("months_on_platform"),
        dflt("active_listings", "int"),
        dflt("customer_rating", "double"),
        dflt("avg_order_size", "decimal(18,2)"),
        dflt("refund_rate", "double"),
        dflt("zero_sales_days_last_90d", "int"),
        dflt("avg_monthly_txn_count", "int"),
        dflt("gross_sales_trend", "double"),
        dflt("gross_sales_pre_avg_monthly", "decimal(18,2)"),
    )


def months_on_platform(as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> Column:
    return F.floor(F.datediff(F.lit(as_of), F.col("platform_join_date")) / policy.days_per_month).cast("int")


def ranked_performers(portfolio: DataFrame, merchants: DataFrame, financings: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every top performer with its 1-based position by uplift within the partner."""
    ranked = rank_within(
        top_performers(portfolio, policy),
        ["partner_id"],
        [F.col("sales_uplift_pct").desc(), F.col("financing_id").asc()],
        "uplift_rank",
    ).select("partner_id", "uplift_rank", "financing_id", "merchant_id", "sales_uplift_pct", "repayment_pace")
    who = merchants.select("merchant_id", "merchant_name", "segment", "country")
    terms = financings.select("financing_id", "partner_revenue_share", "status")
    return ranked.join(who, "merchant_id").join(terms, "financing_id").select(
        "partner_id", "uplift_rank", "financing_id", "merchant_id", "merchant_name", "segment", "country",
        "sales_uplift_pct", "repayment_pace", "partner_revenue_share", "status",
    )


def report_merchant_view(portfolio: DataFrame, merchants: DataFrame, financings: DataFrame) -> DataFrame:
    """Identity, standing, pre-credit profile and loan facts of every portfolio
    loan, ranked by pace within its partner.  Missing numbers become 0; text stays as stored."""
    ranked = rank_within(
        portfolio.select("financing_id", "partner_id", "merchant_id", "repayment_pace", "sales_uplift_pct"),
        ["partner_id"],
        [F.col("repayment_pace").desc(), F.col("financing_id").asc()],
        "pace_rank",
    )
    profile = merchants.select("merchant_id", "merchant_name", "segment", "country", "city", *_PROFILE_NUMBERS)
    terms = financings.select(
        "financing_id", "status", "disbursement_date", "gross_sales_pre_avg_monthly", "partner_revenue_share",
        "total_prior_credits",
    )
    return ranked.join(profile, "merchant_id").join(terms, "financing_id").fillna(0).select(
        "financing_id", "partner_id", "pace_rank", "merchant_id", "merchant_name", "segment", "country", "city", "status",
        "repayment_pace", "sales_uplift_pct", "gross_sales_pre_avg_monthly", *_PROFILE_NUMBERS,
        "disbursement_date", "partner_revenue_share", "total_prior_credits",
    )


_PROFILE_NUMBERS = (
    "gross_sales_trend", "avg_order_size", "refund_rate", "customer_rating", "active_listings", "avg_monthly_txn_count",
    "zero_sales_days_last_90d",
)
