"""Weekly report jobs: report input, digest text, payload, outbox, chat context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import cohorts as c
from lendscope.operators import kpis as k
from lendscope.operators import messaging as msg
from lendscope.operators import portfolio as pf
from lendscope.operators import reports as r
from lendscope.operators.ranking import top_k_within
from lendscope.plans.book import Book
from lendscope.policy import DEFAULT_POLICY, Policy
from lendscope.session import new_run_dir
from lendscope.sources.jsonio import read_json, write_json


def _snapshot(b: Book) -> DataFrame:
    return k.partner_snapshot(b.t.partners, b.t.financings, b.t.credit_applications, b.ledger_week, b.as_of, b.policy)


def _originations(b: Book) -> DataFrame:
    return k.weekly_originations(b.t.partners, b.t.financings, b.as_of, b.policy)


def _ranked_top(b: Book, k: int) -> DataFrame:
    """The first ``k`` top performers per partner by uplift, with the merchant's country."""
    top = top_k_within(
        pf.top_performers(b.portfolio, b.policy),
        ["partner_id"],
        [F.col("sales_uplift_pct").desc(), F.col("financing_id").asc()],
        "uplift_rank",
        k,
    )
    return top.join(b.t.merchants.select("merchant_id", "country"), "merchant_id")


def _profile(b: Book) -> DataFrame:
    return c.icp_profile(c.cohort_profiles(c.icp_cohort(b.portfolio, b.policy), b.t.merchants, b.as_of, b.policy))


def _digests(b: Book) -> DataFrame:
    return r.weekly_digest(
        _snapshot(b),
        _originations(b),
        _ranked_top(b, b.policy.top_uplift_k),
        pf.top_avg_uplift(b.t.partners, b.top),
        r.icp_checklist(_profile(b)),
        b.as_of,
        b.policy,
    )


def report_input(
    spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY, portfolio_path: str | None = None
) -> DataFrame:
    """Nested per-partner input of the weekly report."""
    b = _book(spark, tables_dir, as_of, policy, portfolio_path)
    view = pf.report_merchant_view(b.portfolio, b.t.merchants, b.t.financings)
    best = view.filter(F.col("pace_rank") <= policy.report_rows)
    return r.report_input(_snapshot(b), _originations(b), best, b.as_of, policy)


def _book(spark: SparkSession, tables_dir: str, as_of, policy: Policy, portfolio_path: str | None = None) -> Book:
    """The report inputs with a kept portfolio: the snapshot at ``portfolio_path``, or one written now."""
    b = Book(spark, tables_dir, as_of, policy)
    if portfolio_path:
        b.use_portfolio(portfolio_path)
    else:
        b.keep_portfolio()
    return b


def weekly_digest(
    spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY, portfolio_path: str | None = None
) -> DataFrame:
    """Weekly report text per partner."""
    return _digests(_book(spark, tables_dir, as_of, policy, portfolio_path))


def delivery_outbox(
    spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY, portfolio_path: str | None = None
) -> DataFrame:
    """Digest chunks addressed to each partner's contact; nothing is sent."""
    b = _book(spark, tables_dir, as_of, policy, portfolio_path)
    return r.delivery_outbox(_digests(b), b.t.partners, policy)


def partner_payload(
    spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY, portfolio_path: str | None = None
) -> DataFrame:
    """Per-partner payload, written as JSON to one folder per partner
    (``partner=<id>``); returns the payloads read back from the JSON.  All top
    performers lie beside the payload, a row each, in ``top_performers/partner=<id>``."""
    b = _book(spark, tables_dir, as_of, policy, portfolio_path)
    payload = r.partner_payload(
        _snapshot(b),
        pf.portfolio_partition(b.t.partners, b.classified),
        _ranked_top(b, policy.top_uplift_k),
        _profile(b),
        _digests(b),
        policy,
    )
    path = new_run_dir(spark, "partner_payloads")
    write_json(payload.withColumn("partner", payload["partner_id"]), f"{path}/payloads", ("partner",))
    ranked = pf.ranked_performers(b.portfolio, b.t.merchants, b.t.financings, policy)
    write_json(ranked.withColumn("partner", ranked["partner_id"]), f"{path}/top_performers", ("partner",))
    return read_json(spark, f"{path}/payloads", payload.schema)


def conversation_context(
    spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY, portfolio_path: str | None = None
) -> DataFrame:
    """Context for replying in each partner chat, from the last digest sent before its last message.
    The ideal profile and the top performers are those of the report date."""
    b = _book(spark, tables_dir, as_of, policy, portfolio_path)
    messages, digests = msg.chat_messages(b.t.partner_chats), msg.sent_digests(b.t.deliveries)
    chats = messages.groupBy("conv_id", "partner_id").agg(F.max("sent_at").alias("last_message_at"))
    chats = msg.with_last_digest(chats, digests)
    weeks = digests.select("partner_id", F.col("report_week").alias("report_date"))
    return r.conversation_context(
        chats,
        digests,
        k.kpis_at(weeks, b.t.financings, b.t.credit_applications, b.t.daily_sales, policy),
        r.icp_checklist(_profile(b)),
        pf.context_top_performers(b.portfolio, policy),
        msg.recent_messages(messages, policy.recent_messages),
    )


def experiment_lift(
    spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY, weeks: int = 8
) -> DataFrame:
    """Growth of approval rate and revenue share with the weekly digest against without."""
    b = Book(spark, tables_dir, as_of, policy)
    return r.experiment_lift(b.t.experiment_assignments, b.t.credit_applications, b.t.financings, b.as_of, weeks)
