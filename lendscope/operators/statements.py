"""What partners are told every month: their merchants' balances, and how the programme does."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import ratio
from lendscope.operators.kpis import approval_rate
from lendscope.policy import APPROVED, DEFAULT_POLICY, LEDGER_START, Policy
from lendscope.schemas import MONEY


def _months(partners: DataFrame, first: Column, last: dt.date) -> DataFrame:
    months = F.sequence(first, F.trunc(F.lit(last), "month"), F.expr("INTERVAL 1 MONTH"))
    return partners.select("partner_id", F.explode(months).alias("month"))


def partner_statements(partners: DataFrame, financings: DataFrame, ledger_rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Monthly statement per partner: what its merchants owed, new loans,
    repayments, what they owe now, and the revenue share earned.

    A loan owes its total due less what it repaid since disbursement, never less
    than nothing, so an overpayment doesn't lower what others owe.  Loans from
    before the ledger begins are left out.
    """
    none, dated = F.lit(0).cast(MONEY), F.col("disbursement_date").between(F.lit(LEDGER_START), F.lit(as_of))
    loans = financings.filter(dated).select(
        "financing_id", "partner_id", "disbursement_date", "total_repayment_amount", "partner_revenue_share"
    )
    month_of = F.trunc("sale_date", "month").alias("month")
    paid = ledger_rows.join(loans.select("financing_id", "disbursement_date"), "financing_id")
    paid = paid.filter(F.col("sale_date") >= F.col("disbursement_date")).groupBy("financing_id", month_of).agg(F.sum("repayment_amount").alias("_paid"))
    until = Window.partitionBy("financing_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    open_months = F.sequence(F.trunc("disbursement_date", "month"), F.trunc(F.lit(as_of), "month"), F.expr("INTERVAL 1 MONTH"))
    grid = loans.withColumn("month", F.explode(open_months)).join(paid, ["financing_id", "month"], "left")
    owed = F.greatest(F.col("total_repayment_amount") - F.coalesce(F.sum("_paid").over(until), none), none)
    is_new = F.col("month") == F.trunc("disbursement_date", "month")
    sums = grid.withColumn("_owed", owed).groupBy("partner_id", "month").agg(
        F.sum("_owed").cast(MONEY).alias("closing_balance"),
        F.count_if(is_new).alias("new_loans"),
        F.sum(F.when(is_new, F.col("total_repayment_amount"))).cast(MONEY).alias("new_due"),
        F.sum(F.when(is_new, F.col("partner_revenue_share"))).cast(MONEY).alias("revenue_share"),
    )
    out = _months(partners, F.lit(LEDGER_START), as_of).join(sums, ["partner_id", "month"], "left").fillna(0)
    opening = F.coalesce(F.lag("closing_balance").over(Window.partitionBy("partner_id").orderBy("month")), none)
    out = out.withColumn("opening_balance", opening)
    repaid = (F.col("opening_balance") + F.col("new_due") - F.col("closing_balance")).cast(MONEY)
    return out.select(
        "partner_id", "month", "opening_balance", "new_loans", "new_due", repaid.alias("repaid"), "closing_balance", "revenue_share"
    )


def impact_scorecard(
    partners: DataFrame,
    applications: DataFrame,
    financings: DataFrame,
    digests: DataFrame,
    audited: DataFrame,
    as_of: dt.date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Each month's approvals, revenue share, and digests read, answered and
    correct, per partner, with the number of goals met.

    ``digests`` has one row per digest sent, ``audited`` one per figure checked.
    """

    def monthly(rows: DataFrame, day: str, *values: Column) -> DataFrame:
        return rows.groupBy("partner_id", F.trunc(day, "month").alias("month")).agg(*values)

    def share(condition: Column) -> Column:
        return ratio(F.count_if(condition) * 100, F.count(F.lit(1)), 1)

    parts = (
        monthly(applications, "applied_at", approval_rate(F.count_if(F.col("status") == APPROVED), F.count(F.lit(1))).alias("approval_rate_pct")),
        monthly(financings, "disbursement_date", F.sum("partner_revenue_share").cast(MONEY).alias("revenue_share")),
        monthly(digests, "report_week", F.count(F.lit(1)).alias("digests"), share(F.col("is_read")).alias("read_pct"), share(F.col("replied")).alias("reply_pct")),
        monthly(audited, "report_week", share(F.col("flagged")).alias("wrong_figures_pct")),
    )
    first = F.trunc(F.add_months(F.lit(as_of), 1 - policy.scorecard_months), "month")
    out = _months(partners, first, as_of)
    for part in parts:
        out = out.join(part, ["partner_id", "month"], "left")
    out = out.fillna(0, ["approval_rate_pct", "revenue_share", "digests"])
    by_month = Window.partitionBy("partner_id").orderBy("month")

    def lift(name: str) -> Column:
        before = F.lag(name, policy.goal_months_back).over(by_month)
        return ratio((F.col(name) - before) * 100, before, 1)

    out = out.withColumns({"approval_lift_pct": lift("approval_rate_pct"), "revenue_lift_pct": lift("revenue_share")})
    goals = (
        F.col("approval_lift_pct") >= policy.goal_approval_lift,
        F.col("revenue_lift_pct") >= policy.goal_revenue_lift,
        F.col("read_pct") > policy.goal_read_above,
        F.col("reply_pct") > policy.goal_reply_above,
        F.col("wrong_figures_pct") < policy.goal_wrong_below,
    )
    met = sum((F.coalesce(goal, F.lit(False)).cast("int") for goal in goals), F.lit(0))
    return out.select(
        "partner_id", "month", "approval_rate_pct", "approval_lift_pct", "revenue_share", "revenue_lift_pct", "digests",
        "read_pct", "reply_pct", "wrong_figures_pct", met.alias("goals_met"),
    )
