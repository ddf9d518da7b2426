"""ICP and lead jobs.  With ``portfolio_path``, the cohort jobs read a kept portfolio instead of the sales feed."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import cohorts as c
from lendscope.operators import lead_model, leads
from lendscope.operators import portfolio as pf
from lendscope.operators.ranking import rank_within
from lendscope.plans.book import Book
from lendscope.policy import DEFAULT_POLICY, Policy
from lendscope.session import new_run_dir
from lendscope.sources.snapshots import read_snapshot, write_snapshot

log = logging.getLogger(__name__)


def icp_cohort(
    spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY, portfolio_path: str | None = None
) -> DataFrame:
    """Loans that define each partner's ideal customer profile."""
    b = Book(spark, tables_dir, as_of, policy, portfolio_path=portfolio_path)
    return c.icp_cohort(b.portfolio, policy).select(
        "partner_id", "cohort_rank", "financing_id", "merchant_id", "repayment_pace", "sales_uplift_pct", "is_fallback"
    )


def _profiles(b: Book) -> DataFrame:
    return c.cohort_profiles(c.icp_cohort(b.portfolio, b.policy), b.t.merchants, b.as_of, b.policy)


def icp_profile(
    spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY, portfolio_path: str | None = None
) -> DataFrame:
    """Statistics of eight pre-credit features over each partner's ICP cohort."""
    return c.icp_profile(_profiles(Book(spark, tables_dir, as_of, policy, portfolio_path=portfolio_path)))


def icp_category_shares(
    spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY, portfolio_path: str | None = None
) -> DataFrame:
    """Segment and country mix of each partner's ICP cohort."""
    return c.icp_category_shares(_profiles(Book(spark, tables_dir, as_of, policy, portfolio_path=portfolio_path)))


def lead_scores(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every profiled merchant scored on the ideal-customer floors."""
    b = Book(spark, tables_dir, as_of, policy)
    return leads.lead_scores(b.t.merchant_profiles, policy)


def lookalike_leads(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Best-scored merchants per partner that never applied for or took credit."""
    b = Book(spark, tables_dir, as_of, policy)
    return leads.lookalike_leads(b.t.merchant_profiles, b.t.credit_applications, b.t.financings, policy)


def learned_lead_scores(
    spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY, model_path: str | None = None
) -> DataFrame:
    """Every profiled merchant's learned chance of becoming a top performer, and
    the ranking of those that never applied.

    The model learns from the merchants with a portfolio loan and is saved to a
    folder that the log names.  With ``model_path``, a saved model scores
    this roster and nothing is learned."""
    b = Book(spark, tables_dir, as_of, policy)
    loans = b.portfolio.groupBy("merchant_id").agg(F.bool_or(F.coalesce(pf.is_top(policy), F.lit(False))).alias("was_top"))
    applied = b.t.credit_applications.select("merchant_id").union(b.t.financings.select("merchant_id")).distinct()
    profiles = b.t.merchant_profiles.withColumnRenamed("external_merchant_id", "merchant_id").dropDuplicates(["partner_id", "merchant_id"])
    profiles = profiles.join(loans, "merchant_id", "left").join(applied.withColumn("_applied", F.lit(True)), "merchant_id", "left")
    # fitting passes over the rows many times
    profiles = read_snapshot(spark, write_snapshot(profiles.withColumn("never_applied", F.col("_applied").isNull()), "lead_profiles"))
    if model_path is None:
        model_path = new_run_dir(spark, "models/lead_scores")
        lead_model.fit(profiles, "was_top").save(model_path)
        log.info("lead model saved to %s", model_path)
    scored = lead_model.score(PipelineModel.load(model_path), profiles)
    scored = scored.select("partner_id", "merchant_id", "was_top", "never_applied", "score")
    new = rank_within(scored.filter("never_applied"), ["partner_id"], [F.col("score").desc(), F.col("merchant_id").asc()], "lead_rank")
    return scored.filter("NOT never_applied").withColumn("lead_rank", F.lit(None).cast("int")).unionByName(new)
