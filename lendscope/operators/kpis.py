"""Partner KPIs for a report date: revenue share, application funnel, loans,
the week's sellers and sales, consistency, originations and denial reasons.

Every KPI returns one row per ``partners`` row, zeros included, so a partner
without data still appears in its report.  The report week spans the eight
dates ``as_of - 7`` .. ``as_of``; a merchant "sold every day" with seven.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions import ratio
from lendscope.operators.ranking import rank_within, top_k_within
from lendscope.operators.portfolio import repayment_pace
from lendscope.policy import ACTIVE, APPROVED, DEFAULT_POLICY, DENIED, LIVE_STATUSES, Policy
from lendscope.schemas import MONEY



def _zero_fill(partners: DataFrame, per_partner: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    out = partners.select("partner_id").join(per_partner, "partner_id", "left")
    return out.select("partner_id", *[F.coalesce(F.col(c), d).alias(c) for c, d in defaults.items()])


def _zl() -> Column:
    return F.lit(0).cast("bigint")


def _zm() -> Column:
    return F.lit(0).cast(MONEY)


def week_start(as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> dt.date:
    return as_of - dt.timedelta(days=policy.week_days)


def live_financings(financings: DataFrame) -> DataFrame:
    """Loans that count as live: status exactly ACTIVE or PAID."""
    return financings.filter(F.col("status").isin(*LIVE_STATUSES))


def revenue_share_total(partners: DataFrame, financings: DataFrame) -> DataFrame:
    live = live_financings(financings)
    agg = live.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("live_loans"),
        F.sum("partner_revenue_share").cast(MONEY).alias("revenue_share"),
    )
    return _zero_fill(partners, agg, {"live_loans": _zl(), "revenue_share": _zm()})


def loan_counts(partners: DataFrame, financings: DataFrame) -> DataFrame:
    """Revenue share over live loans and the count of ACTIVE loans, in one pass."""
    agg = financings.groupBy("partner_id").agg(
        F.sum(F.when(F.col("status").isin(*LIVE_STATUSES), F.col("partner_revenue_share"))).cast(MONEY).alias(
            "revenue_share"
        ),
        F.count_if(F.col("status") == ACTIVE).alias("active_merchants"),
    )
    return _zero_fill(partners, agg, {"revenue_share": _zm(), "active_merchants": _zl()})


def active_loan_count(partners: DataFrame, financings: DataFrame) -> DataFrame:
    agg = financings.groupBy("partner_id").agg(F.count_if(F.col("status") == ACTIVE).alias("active_merchants"))
    return _zero_fill(partners, agg, {"active_merchants": _zl()})


def applications_until(applications: DataFrame, as_of: dt.date) -> DataFrame:
    return applications.filter(F.col("applied_at") <= F.lit(as_of))


def application_funnel(partners: DataFrame, applications: DataFrame, as_of: dt.date) -> DataFrame:
    """All-time funnel up to the report date; placeholder merchant ids count."""
    agg = applications_until(applications, as_of).groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == APPROVED).alias("approved"),
        F.count_if(F.col("status") == DENIED).alias("denied"),
    )
    out = _zero_fill(partners, agg, {"total": _zl(), "approved": _zl(), "denied": _zl()})
    return out.withColumn("approval_rate_pct", approval_rate(F.col("approved"), F.col("total")))


def approval_rate(approved: Column, total: Column) -> Column:
    return F.coalesce(F.when(total > 0, ratio(approved * 100, total, 1)), F.lit(0.0))


def denial_reason_counts(applications: DataFrame, as_of: dt.date) -> DataFrame:
    denied = applications_until(applications, as_of).filter(
        (F.col("status") == DENIED) & F.col("denial_reason").isNotNull()
    )
    return denied.groupBy("partner_id", "denial_reason").agg(F.count(F.lit(1)).alias("n"))


def top_denial_reasons(applications: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    counts = denial_reason_counts(applications, as_of)
    return top_k_within(
        counts,
        ["partner_id"],
        [F.col("n").desc(), F.col("denial_reason").asc()],
        "reason_rank",
        policy.denial_reasons_k,
    )


def week_rows(ledger_week: DataFrame, financings: DataFrame) -> DataFrame:
    """Week's ledger rows whose loan is live (a semi join on the loan id)."""
    live = live_financings(financings).select("financing_id")
    return ledger_week.join(live, "financing_id", "left_semi")


def _merchant_week(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per merchant and report key: week's sales, dates, dates with sales > 0."""
    return rows.groupBy(*keys, "merchant_id").agg(
        F.sum("gross_sales").alias("_sales"),
        F.count(F.lit(1)).alias("_days"),
        F.count_if(F.col("gross_sales") > 0).alias("_positive_days"),
    )


def weekly_sales_totals(partners: DataFrame, rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Sellers and gross sales per partner from live-loan week rows.

    Rows are one per merchant-day, so sellers are counted after a
    merchant-level pre-aggregation instead of with a distinct count.
    """
    per_m = _merchant_week(rows, ["partner_id"])
    agg = per_m.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("selling_merchants"),
        F.sum("_sales").cast(MONEY).alias("weekly_gross_sales"),
        F.count_if(F.col("_positive_days") >= policy.every_day_min_days).alias("consistent_merchants"),
    )
    return _zero_fill(
        partners,
        agg,
        {"selling_merchants": _zl(), "weekly_gross_sales": _zm(), "consistent_merchants": _zl()},
    )


def consistency_pct(consistent: Column, active: Column) -> Column:
    pct = F.least(F.lit(100.0), ratio(consistent * 100, active, 1))
    return F.coalesce(F.when(active > 0, pct), F.lit(0.0))


def weekly_consistency(partners: DataFrame, rows: DataFrame, financings: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    totals = weekly_sales_totals(partners, rows, policy).select("partner_id", "consistent_merchants")
    active = active_loan_count(partners, financings).withColumnRenamed("active_merchants", "active_loans")
    out = totals.join(active, "partner_id")
    return out.withColumn("consistency_pct", consistency_pct(F.col("consistent_merchants"), F.col("active_loans")))


def weekly_originations(partners: DataFrame, financings: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    start = F.lit(week_start(as_of, policy))
    loans = financings.filter(F.col("disbursement_date") <= F.lit(as_of))
    new = F.col("disbursement_date") >= start
    agg = loans.groupBy("partner_id").agg(
        F.count_if(new).alias("new_loans"),
        F.sum(F.when(new, F.col("partner_revenue_share"))).cast(MONEY).alias("new_revenue_share"),
        F.sum("partner_revenue_share").cast(MONEY).alias("total_revenue_share"),
    )
    return _zero_fill(
        partners, agg, {"new_loans": _zl(), "new_revenue_share": _zm(), "total_revenue_share": _zm()}
    )


def partner_snapshot(
    partners: DataFrame,
    financings: DataFrame,
    applications: DataFrame,
    ledger_week: DataFrame,
    as_of: dt.date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """One KPI row per partner for the report date."""
    loans = loan_counts(partners, financings)
    funnel = application_funnel(partners, applications, as_of)
    week = weekly_sales_totals(partners, week_rows(ledger_week, financings), policy)
    reasons = top_denial_reasons(applications, as_of, policy).groupBy("partner_id").agg(
        F.array_sort(F.collect_list(F.struct("reason_rank", "denial_reason"))).alias("_r")
    )
    out = (
        partners.select("partner_id", "partner_name", "rev_share_rate")
        .join(loans, "partner_id")
        .join(funnel, "partner_id")
        .join(week, "partner_id")
        .join(reasons, "partner_id", "left")
    )
    return out.select(
        "partner_id",
        "partner_name",
        "rev_share_rate",
        "revenue_share",
        F.col("total").alias("total_applications"),
        "approved",
        "denied",
        "approval_rate_pct",
        "active_merchants",
        "selling_merchants",
        "weekly_gross_sales",
        consistency_pct(F.col("consistent_merchants"), F.col("active_merchants")).alias("weekly_consistency_pct"),
        F.coalesce(F.transform("_r", lambda r: r["denial_reason"]), F.array().cast("array<string>")).alias(
            "top_denial_reasons"
        ),
    )


def weekly_performance(
    merchants: DataFrame,
    financings: DataFrame,
    ledger_week: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """One row per merchant that sold on a live loan in the report week."""
    rows = week_rows(ledger_week, financings).join(merchants.select("merchant_id", "merchant_name"), "merchant_id")
    per_m = rows.groupBy("merchant_id").agg(
        F.sum("gross_sales").cast(MONEY).alias("week_gross_sales"),
        F.count(F.lit(1)).alias("days_with_sales"),
        F.first("merchant_name").alias("merchant_name"),
    )
    live = live_financings(financings)
    latest = live.groupBy("merchant_id").agg(
        F.max_by(
            F.struct(
                "financing_id",
                "partner_id",
                "gross_sales_pre_avg_monthly",
                "amount_repaid",
                "days_since_disbursement",
                "total_repayment_amount",
                "expected_days",
            ),
            F.struct("disbursement_date", "financing_id"),
        ).alias("loan")
    )
    j = per_m.join(latest, "merchant_id").select("*", "loan.*").drop("loan")
    monthly = F.col("gross_sales_pre_avg_monthly")
    uplift = ratio((F.col("week_gross_sales") * 4 - monthly) * 100, monthly, 1)
    out = j.select(
        "partner_id",
        "merchant_id",
        "merchant_name",
        "financing_id",
        "week_gross_sales",
        "days_with_sales",
        (F.col("days_with_sales") >= policy.every_day_min_days).alias("sold_every_day"),
        F.round(monthly.cast("decimal(24,4)") / 4, 2).cast(MONEY).alias("weekly_baseline"),
        F.coalesce(F.when(monthly > 0, uplift), F.lit(0.0)).alias("weekly_uplift_pct"),
        repayment_pace(policy).alias("repayment_pace"),
    )
    return rank_within(
        out,
        ["partner_id"],
        [F.col("week_gross_sales").desc(), F.col("merchant_id").asc()],
        "week_rank",
    )


def history_dates(as_of: dt.date, weeks: int) -> list[dt.date]:
    return [as_of - dt.timedelta(days=7 * j) for j in range(weeks)]


def report_dates_of_sale(as_of: dt.date, weeks: int) -> Column:
    """Weekly report dates ``as_of - 7j`` whose 8-date window holds ``sale_date``.

    A date belongs to the first report date on or after it, and also to the
    next one when it falls exactly on a report date.
    """
    offset = F.datediff(F.lit(as_of), F.col("sale_date"))
    j1 = F.floor(offset / 7).cast("int")
    js = F.when(offset % 7 == 0, F.array(j1, j1 - 1)).otherwise(F.array(j1))
    js = F.filter(js, lambda j: (j >= 0) & (j < weeks))
    return F.transform(js, lambda j: F.date_sub(F.lit(as_of), j * 7))


def weekly_sales_history(
    partners: DataFrame,
    sales: DataFrame,
    as_of: dt.date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Sellers, gross sales and seven-day sellers for each weekly report date,
    all weeks in one pass over the ledger (each row lands in one or two weeks)."""
    from lendscope.operators.sales import ledger

    weeks = policy.history_weeks
    first = as_of - dt.timedelta(days=7 * (weeks - 1) + policy.week_days)
    rows = ledger(sales, as_of, first).select("partner_id", "merchant_id", "sale_date", "gross_sales")
    rows = rows.withColumn("report_date", F.explode(report_dates_of_sale(as_of, weeks)))
    per_m = _merchant_week(rows, ["partner_id", "report_date"])
    agg = per_m.groupBy("partner_id", "report_date").agg(
        F.count(F.lit(1)).alias("selling_merchants"),
        F.sum("_sales").cast(MONEY).alias("gross_sales"),
        F.count_if(F.col("_positive_days") >= policy.every_day_min_days).alias("seven_day_sellers"),
    )
    grid = partners.select("partner_id").withColumn(
        "report_date", F.explode(F.array(*[F.lit(d) for d in history_dates(as_of, weeks)]))
    )
    out = grid.join(agg, ["partner_id", "report_date"], "left")
    return out.select(
        "partner_id",
        "report_date",
        F.coalesce("selling_merchants", _zl()).alias("selling_merchants"),
        F.coalesce("gross_sales", _zm()).alias("gross_sales"),
        F.coalesce("seven_day_sellers", _zl()).alias("seven_day_sellers"),
    )


def approx_weekly_sellers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct sellers per partner and ISO week (rsd 1%), with
    exact row counts; the sketch merges map-side, so no merchant list moves."""
    week = F.date_trunc("week", F.col("sale_date")).cast("date")
    return sales.groupBy("partner_id", week.alias("week_start")).agg(
        F.approx_count_distinct("merchant_id", rsd).alias("approx_sellers"),
        F.count(F.lit(1)).alias("row_count"),
    )


def kpis_at(
    keys: DataFrame,
    financings: DataFrame,
    applications: DataFrame,
    sales: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Snapshot KPIs for many ``(partner_id, report_date)`` pairs in one pass.

    Applications are pre-aggregated per partner and day before the range
    condition ``applied_at <= report_date``; each first-arrival sales row goes to
    those of its partner's report dates whose week holds it.
    """
    from lendscope.operators.sales import first_arrival

    keys = keys.select("partner_id", "report_date").distinct()
    loans = financings.groupBy("partner_id").agg(
        F.sum(F.when(F.col("status").isin(*LIVE_STATUSES), F.col("partner_revenue_share"))).cast(MONEY).alias(
            "revenue_share"
        ),
        F.count_if(F.col("status") == ACTIVE).alias("active_merchants"),
    )
    daily_apps = applications.groupBy("partner_id", "applied_at").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("status") == APPROVED).alias("_ok")
    )
    apps = (
        keys.join(daily_apps, "partner_id")
        .filter(F.col("applied_at") <= F.col("report_date"))
        .groupBy("partner_id", "report_date")
        .agg(F.sum("_n").alias("_total"), F.sum("_ok").alias("_approved"))
    )
    lo = keys.select(F.min("report_date")).scalar()
    hi = keys.select(F.max("report_date")).scalar()
    window = sales.filter(
        (F.col("sale_date") >= F.date_sub(lo, policy.week_days)) & (F.col("sale_date") <= hi)
    )
    rows = week_rows(first_arrival(window), financings).select("partner_id", "merchant_id", "sale_date", "gross_sales")
    dates = keys.groupBy("partner_id").agg(F.collect_set("report_date").alias("_dates"))
    sees = F.filter("_dates", lambda d: d.between(F.col("sale_date"), F.date_add("sale_date", policy.week_days)))
    rows = rows.join(dates, "partner_id").withColumn("report_date", F.explode(sees)).drop("_dates")
    per_m = _merchant_week(rows, ["partner_id", "report_date"])
    wk = per_m.groupBy("partner_id", "report_date").agg(
        F.sum("_sales").cast(MONEY).alias("weekly_gross_sales"),
        F.count_if(F.col("_positive_days") >= policy.every_day_min_days).alias("_consistent"),
    )
    out = keys.join(loans, "partner_id", "left").join(apps, ["partner_id", "report_date"], "left").join(
        wk, ["partner_id", "report_date"], "left"
    )
    active = F.coalesce(F.col("active_merchants"), _zl())
    total = F.coalesce(F.col("_total"), _zl())
    return out.select(
        "partner_id",
        "report_date",
        F.coalesce("revenue_share", _zm()).alias("revenue_share"),
        approval_rate(F.coalesce(F.col("_approved"), _zl()), total).alias("approval_rate_pct"),
        active.alias("active_merchants"),
        F.coalesce("weekly_gross_sales", _zm()).alias("weekly_gross_sales"),
        consistency_pct(F.coalesce(F.col("_consistent"), _zl()), active).alias("weekly_consistency_pct"),
    )


def partner_sales_trend(history: DataFrame) -> DataFrame:
    """Week-over-week change of sellers and gross sales per partner, from the
    weekly history (one row per partner and report date; the window holds at
    most one row per history week)."""
    from pyspark.sql import Window

    w = Window.partitionBy("partner_id").orderBy("report_date")
    prev_sales = F.lag("gross_sales").over(w)
    prev_sellers = F.lag("selling_merchants").over(w)
    return history.select(
        "partner_id",
        "report_date",
        "selling_merchants",
        "gross_sales",
        (F.col("selling_merchants") - prev_sellers).alias("sellers_change"),
        (F.col("gross_sales") - prev_sales).cast(MONEY).alias("gross_sales_change"),
        ratio((F.col("gross_sales") - prev_sales) * 100, prev_sales, 1).alias("gross_sales_change_pct"),
    )
