"""Portfolio jobs: per-loan sales, pace, uplift, classes and their rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import portfolio as pf
from lendscope.plans.book import Book
from lendscope.policy import DEFAULT_POLICY, Policy
from lendscope.sources.snapshots import read_snapshot, write_snapshot


def merchant_portfolio(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per loan of a known merchant with profile, terms, post-credit
    sales, repayment pace and sales uplift, kept as a snapshot of the report date.
    The report and payload jobs take the snapshot's path."""
    b = Book(spark, tables_dir, as_of, policy)
    b.keep_portfolio()
    return b.portfolio.select(*pf.PORTFOLIO_COLUMNS)


def ranked_performers(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every top performer of each partner by sales uplift, written to one folder per partner."""
    b = Book(spark, tables_dir, as_of, policy)
    ranked = pf.ranked_performers(b.portfolio, b.t.merchants, b.t.financings, policy)
    path = write_snapshot(ranked.withColumn("partner", F.col("partner_id")), "ranked_performers", ["partner"])
    return read_snapshot(spark, path).select(*ranked.columns)


def report_merchant_view(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The full merchant view behind the weekly report, one row per portfolio loan."""
    b = Book(spark, tables_dir, as_of, policy)
    return pf.report_merchant_view(b.portfolio, b.t.merchants, b.t.financings)


def post_credit_totals(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per loan with post-credit sales: first-window and total sales, dates, direct flag."""
    b = Book(spark, tables_dir, as_of, policy)
    return pf.post_credit_totals(b.t.financings, b.ledger, policy).select(
        "financing_id", "merchant_id", "sales_30d", "sales_post", "sale_days", "any_direct"
    )


def repayment_pace(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Repayment pace of every loan from its stored columns."""
    b = Book(spark, tables_dir, as_of, policy)
    return b.t.financings.select("financing_id", "partner_id", pf.repayment_pace(policy).alias("repayment_pace"))


def sales_uplift(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Post-credit monthly sales of every loan against its pre-credit baseline."""
    b = Book(spark, tables_dir, as_of, policy)
    totals = pf.post_credit_totals(b.t.financings, b.ledger, policy).select("financing_id", "sales_post")
    loans = b.t.financings.select("financing_id", "gross_sales_pre_avg_monthly").join(totals, "financing_id", "left")
    post = F.coalesce("sales_post", F.lit(0).cast("decimal(18,2)"))
    return loans.select(
        "financing_id",
        post.alias("sales_post"),
        pf.sales_uplift(post, F.col("gross_sales_pre_avg_monthly"), policy).alias("sales_uplift_pct"),
    )


def classify_portfolio(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every portfolio loan labelled risk, top or neutral."""
    return Book(spark, tables_dir, as_of, policy).classified.select(
        "financing_id", "partner_id", "merchant_id", "repayment_pace", "sales_uplift_pct", "class"
    )


def top_performers(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Loans that repay fast, are live and grew their sales by the set margin."""
    return Book(spark, tables_dir, as_of, policy).top.select(
        "financing_id", "partner_id", "merchant_id", "merchant_name", "repayment_pace", "sales_uplift_pct"
    )


def top_by_uplift(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each partner's best top performers by sales uplift (flagship report list)."""
    b = Book(spark, tables_dir, as_of, policy)
    return pf.top_by_uplift(b.portfolio, policy).select(
        "partner_id", "uplift_rank", "financing_id", "merchant_id", "sales_uplift_pct", "repayment_pace"
    )


def top_by_pace(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each partner's fastest-repaying loans, the rows the weekly report reads."""
    b = Book(spark, tables_dir, as_of, policy)
    return pf.top_by_pace(b.portfolio, policy).select(
        "partner_id", "pace_rank", "financing_id", "merchant_id", "status", "repayment_pace", "sales_uplift_pct"
    )


def portfolio_partition(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Risk, top and neutral loan counts per partner."""
    b = Book(spark, tables_dir, as_of, policy)
    return pf.portfolio_partition(b.t.partners, b.classified)


def class_shortlists(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """All top loans, ten neutral and five risk loans per partner."""
    b = Book(spark, tables_dir, as_of, policy)
    return pf.class_shortlists(b.classified, policy).select(
        "partner_id", "class", "list_rank", "financing_id", "merchant_id", "repayment_pace", "sales_uplift_pct"
    )


def context_top_performers(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """First top performers in pace order with a first/repeat credit label."""
    b = Book(spark, tables_dir, as_of, policy)
    return pf.context_top_performers(b.portfolio, policy).select(
        "partner_id",
        "context_rank",
        "financing_id",
        "merchant_name",
        "segment",
        "repayment_pace",
        "sales_uplift_pct",
        "credit_label",
    )


def credit_impact(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Baseline against post-credit monthly sales of each partner's top performers."""
    b = Book(spark, tables_dir, as_of, policy)
    return pf.credit_impact(b.top, policy)


def incremental_revenue(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Extra partner commission from top performers' sales growth."""
    b = Book(spark, tables_dir, as_of, policy)
    return pf.incremental_revenue(b.t.partners, b.top, policy)


def top_avg_uplift(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Mean sales uplift of each partner's top performers."""
    b = Book(spark, tables_dir, as_of, policy)
    return pf.top_avg_uplift(b.t.partners, b.top)


def report_profile_view(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Merchant profile of each portfolio loan with defaults for missing values."""
    b = Book(spark, tables_dir, as_of, policy)
    return pf.report_profile_view(b.portfolio, b.t.merchants, b.as_of, policy)


def approx_uplift_quantiles(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Approximate uplift quartiles per partner and segment (mergeable sketches,
    so a hot partner costs no more than its share of the scan)."""
    b = Book(spark, tables_dir, as_of, policy)
    p = b.portfolio.withColumn("segment", F.lower(F.trim("segment")))
    q = F.percentile_approx("sales_uplift_pct", [0.25, 0.5, 0.75], 10000)
    agg = p.groupBy("partner_id", "segment").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "partner_id",
        "segment",
        "n",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )
