"""The book over time: weekly loan classes, partner KPIs week by week, and repayment curves.

Each function passes over the ledger once.  Rows are summed into the first report
date that sees them, and running sums over the dates give what every report
would have said.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import ratio
from lendscope.operators import kpis
from lendscope.operators import portfolio as pf
from lendscope.policy import ACTIVE, APPROVED, DEFAULT_POLICY, DENIED, LEDGER_START, LIVE_STATUSES, PAID, PAUSED, Policy
from lendscope.schemas import MONEY


def _weeks_back(day: Column, as_of: dt.date, weeks: int) -> Column:
    """Weeks between ``as_of`` and the first report date on or after ``day``, or the earliest report date."""
    return F.least(F.floor(F.datediff(F.lit(as_of), day) / 7).cast("int"), F.lit(weeks - 1))


def _report_date(as_of: dt.date, back: Column) -> Column:
    return F.date_sub(F.lit(as_of), back * 7)


def class_history(
    merchants: DataFrame, financings: DataFrame, ledger_rows: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Every loan's class on each weekly report date since its disbursement.

    A loan that is paid off keeps its repaid total and age from the first report
    that says so.  A loan's ledger rows are its merchant's.
    """
    terms = [
        "merchant_id", "financing_id", "partner_id", "disbursement_date", "total_repayment_amount", "expected_days",
        "gross_sales_pre_avg_monthly", F.col("status").alias("_stored"), F.col("amount_repaid").alias("_stored_repaid"),
    ]
    dated = F.col("disbursement_date").between(F.lit(LEDGER_START), F.lit(as_of))
    loans = financings.filter(dated).join(merchants.select("merchant_id"), "merchant_id", "left_semi").select(*terms)
    first = _weeks_back(F.col("disbursement_date"), as_of, policy.history_weeks)
    rows = ledger_rows.select("merchant_id", F.col("financing_id").alias("_loan"), "sale_date", "gross_sales", "repayment_amount")
    weekly = (
        rows.join(loans.select("merchant_id", "financing_id", "disbursement_date"), "merchant_id")
        .groupBy("financing_id", F.least(_weeks_back(F.col("sale_date"), as_of, policy.history_weeks), first).alias("_back"))
        .agg(
            F.sum(F.when(F.col("_loan") == F.col("financing_id"), F.col("repayment_amount"))).alias("_repaid"),
            F.sum(F.when(F.col("sale_date") >= F.col("disbursement_date"), F.col("gross_sales"))).alias("_sales"),
        )
    )
    grid = loans.withColumn("_back", F.explode(F.sequence(F.lit(0), first)))
    until = Window.partitionBy("financing_id").orderBy(F.col("_back").desc()).rowsBetween(Window.unboundedPreceding, 0)
    none = F.lit(0).cast(MONEY)
    dates = grid.join(weekly, ["financing_id", "_back"], "left").withColumns(
        {
            "report_date": _report_date(as_of, F.col("_back")),
            "_sum": F.sum(F.coalesce("_repaid", none)).over(until).cast(MONEY),
            "_post": F.sum(F.coalesce("_sales", none)).over(until).cast(MONEY),
        }
    )
    age = F.datediff("report_date", "disbursement_date")
    full = F.when(F.col("_sum") >= F.col("total_repayment_amount"), F.struct("report_date", F.col("_sum").alias("repaid"), age.alias("age")))
    paused, paid = F.col("_stored") == PAUSED, F.col("_paid").isNotNull()
    dates = dates.withColumn("_paid", F.min(full).over(until)).withColumns(
        {
            "status": F.when(paused, F.lit(PAUSED)).when(paid, F.lit(PAID)).otherwise(F.lit(ACTIVE)),
            "amount_repaid": F.when(paused, F.col("_stored_repaid")).when(paid, F.col("_paid.repaid")).otherwise(F.col("_sum")),
            "days_since_disbursement": F.when(~paused & paid, F.col("_paid.age")).otherwise(age),
        }
    )
    dates = dates.withColumns(
        {
            "repayment_pace": pf.repayment_pace(policy),
            "sales_uplift_pct": pf.sales_uplift(F.col("_post"), F.col("gross_sales_pre_avg_monthly"), policy),
        }
    )
    return pf.classify(dates, policy).select(
        "financing_id", "report_date", "partner_id", "merchant_id", "status", "repayment_pace", "sales_uplift_pct", "class"
    )


def class_movements(history: DataFrame) -> DataFrame:
    """The report dates on which a loan's class differs from a week before."""
    before = F.lag("class").over(Window.partitionBy("financing_id").orderBy("report_date"))
    moved = history.withColumn("from_class", before).filter(F.col("from_class") != F.col("class"))
    return moved.select(
        "financing_id", "report_date", "partner_id", "merchant_id", "from_class", F.col("class").alias("to_class"),
        "repayment_pace", "sales_uplift_pct",
    )


def partner_kpi_trend(
    partners: DataFrame,
    applications: DataFrame,
    financings: DataFrame,
    ledger_rows: DataFrame,
    as_of: dt.date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Application funnel and sales consistency of each partner on every weekly
    report date, with the change from the week before.

    Active loans are counted without looking at every date: a loan adds one where
    it opens and takes one away where it was paid off.
    """
    weeks = policy.history_weeks

    def seen(day: Column) -> Column:
        return _report_date(as_of, _weeks_back(day, as_of, weeks)).alias("report_date")

    funnel = applications.filter(F.col("applied_at") <= F.lit(as_of)).groupBy("partner_id", seen(F.col("applied_at"))).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == APPROVED).alias("approved"),
        F.count_if(F.col("status") == DENIED).alias("denied"),
    )
    start = F.col("disbursement_date")
    end = F.when(F.col("status") == PAID, F.greatest(start, F.date_add(start, F.col("days_since_disbursement"))))
    steps = F.array(F.struct(start.alias("day"), F.lit(1).alias("step")), F.struct(end.alias("day"), F.lit(-1).alias("step")))
    live = financings.filter(F.col("status").isin(*LIVE_STATUSES))
    opened = live.select("partner_id", F.inline(steps)).filter(F.col("day") <= F.lit(as_of))
    opened = opened.groupBy("partner_id", seen(F.col("day"))).agg(F.sum("step").alias("active_loans"))

    earliest = as_of - dt.timedelta(days=7 * (weeks - 1) + policy.week_days)
    sold = ledger_rows.filter((F.col("gross_sales") > 0) & F.col("sale_date").between(F.lit(earliest), F.lit(as_of)))
    sold = sold.select("partner_id", "merchant_id", "financing_id", "sale_date").join(live.select("financing_id", "disbursement_date"), "financing_id")
    sold = sold.withColumn("report_date", F.explode(kpis.report_dates_of_sale(as_of, weeks)))
    days = sold.filter(start <= F.col("report_date")).groupBy("partner_id", "report_date", "merchant_id").count()
    steady = days.filter(F.col("count") >= policy.every_day_min_days).groupBy("partner_id", "report_date")
    steady = steady.agg(F.count(F.lit(1)).alias("consistent_merchants"))

    by_date = Window.partitionBy("partner_id").orderBy("report_date")
    until = by_date.rowsBetween(Window.unboundedPreceding, 0)
    out = partners.select("partner_id", F.explode(F.array(*map(F.lit, kpis.history_dates(as_of, weeks)))).alias("report_date"))
    for part in (funnel, opened, steady):
        out = out.join(part, ["partner_id", "report_date"], "left")
    none = F.lit(0).cast("long")
    sums = {c: F.coalesce(F.sum(c).over(until), none) for c in ("total", "approved", "denied", "active_loans")}
    out = out.withColumns(sums | {"consistent_merchants": F.coalesce("consistent_merchants", none)})
    out = out.withColumns(
        {
            "approval_rate_pct": kpis.approval_rate(F.col("approved"), F.col("total")),
            "consistency_pct": kpis.consistency_pct(F.col("consistent_merchants"), F.col("active_loans")),
        }
    )

    def change(name: str) -> Column:
        return F.col(name) - F.lag(name).over(by_date)

    return out.select(
        "partner_id", "report_date", "total", "approved", "denied", change("total").alias("new_applications"),
        "approval_rate_pct", F.round(change("approval_rate_pct"), 1).alias("approval_rate_change"), "active_loans",
        "consistent_merchants", "consistency_pct", F.round(change("consistency_pct"), 1).alias("consistency_change"),
    )


def repayment_vintages(financings: DataFrame, ledger_rows: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How much of each partner's loans of a month was repaid after every
    further ``days_per_month`` days, against an even pace over the expected days.

    A curve ends where the month's last loan has not had the time.  A loan
    counts up to its total due, so that one overpaid loan hides no other's arrears.
    """
    step, due = policy.days_per_month, F.col("total_repayment_amount")
    age = F.datediff(F.lit(as_of), F.last_day("disbursement_date"))
    loans = financings.filter(F.col("disbursement_date") >= F.lit(LEDGER_START)).select(
        "financing_id", "partner_id", "disbursement_date", "total_repayment_amount", "expected_days",
        F.trunc("disbursement_date", "month").alias("vintage"), F.floor(age / step).cast("int").alias("_last"),
    ).filter(F.col("_last") >= 1)
    days = F.datediff("sale_date", "disbursement_date")
    paid = (
        ledger_rows.select("financing_id", "sale_date", "repayment_amount")
        .join(loans.select("financing_id", "disbursement_date", "_last"), "financing_id")
        .filter((days >= 0) & (days <= F.col("_last") * step))
        .groupBy("financing_id", F.greatest(F.ceil(days / step), F.lit(1)).cast("int").alias("n"))
        .agg(F.sum("repayment_amount").alias("_paid"))
    )
    until = Window.partitionBy("financing_id").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    curve = loans.withColumn("n", F.explode(F.sequence(F.lit(1), F.col("_last")))).join(paid, ["financing_id", "n"], "left")
    sum_paid = F.coalesce(F.sum("_paid").over(until), F.lit(0))
    on_time = (F.col("expected_days") <= 0) | (F.col("n") * step >= F.col("expected_days"))
    expected = F.when(on_time, due).otherwise(F.try_divide(due * (F.col("n") * step), F.col("expected_days").cast("decimal(10,0)")))
    curve = curve.withColumns({"_sum": F.least(sum_paid, due).cast(MONEY), "_expected": expected.cast("decimal(28,8)")})
    out = curve.groupBy("partner_id", "vintage", "n").agg(
        F.count(F.lit(1)).alias("loans"), F.sum(due).cast(MONEY).alias("total_due"), F.sum("_sum").cast(MONEY).alias("repaid"),
        F.sum("_expected").alias("_expected"),
    )

    def share(part: str) -> Column:
        return F.coalesce(ratio(F.col(part) * 100, F.col("total_due"), 1), F.lit(0.0))

    return out.select(
        "partner_id", "vintage", "n", "loans", "total_due", "repaid",
        share("repaid").alias("repaid_pct"), share("_expected").alias("expected_pct"),
    )
