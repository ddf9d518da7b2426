"""Weekly report outputs built from the KPI and portfolio tables: the nested
report input, the digest text, the per-partner payload, the message outbox
and the chat context.  All text is rendered by Spark expressions from
aggregated rows, one row per partner."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.text import strip_ws
from lendscope.operators.messaging import chunk_messages
from lendscope.policy import DEFAULT_POLICY, Policy


def money_text(c: Column) -> Column:
    return F.concat(F.lit("$"), F.format_number(c.cast("decimal(20,2)"), 2))


def pct_text(c: Column) -> Column:
    return F.concat(F.format_string("%.1f", c.cast("double")), F.lit("%"))


def report_input(
    snapshot: DataFrame, originations: DataFrame, by_pace: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Per partner: funnel, the week's signals and the best-paced portfolio
    rows (at most ``report_rows``), nested as the digest consumes them."""
    rows = by_pace.groupBy("partner_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct("pace_rank", *[c for c in by_pace.columns if c not in ("pace_rank", "partner_id")])
            )
        ).alias("portfolio")
    )
    week_start = as_of - dt.timedelta(days=policy.week_days)
    out = snapshot.join(originations, "partner_id").join(rows, "partner_id", "left")
    return out.select(
        "partner_id",
        "partner_name",
        F.lit(as_of).alias("report_date"),
        F.struct(
            F.col("total_applications").alias("total"), "approved", "denied", "approval_rate_pct"
        ).alias("funnel"),
        F.struct(
            F.lit(week_start).alias("week_start"),
            F.lit(as_of).alias("week_end"),
            "selling_merchants",
            "weekly_gross_sales",
            "weekly_consistency_pct",
            "new_loans",
            "new_revenue_share",
            "active_merchants",
        ).alias("week"),
        F.coalesce("portfolio", F.array()).alias("portfolio"),
    )


def icp_checklist(profile: DataFrame) -> DataFrame:
    """One checklist text per partner from the cohort's feature medians."""
    wide = profile.groupBy("partner_id").pivot(
        "feature",
        [
            "months_on_platform",
            "gross_sales_pre_avg_monthly",
            "gross_sales_trend",
            "refund_rate",
            "customer_rating",
            "avg_monthly_txn_count",
            "active_listings",
            "zero_sales_days_last_90d",
        ],
    ).agg(F.first("median_value"))
    def median(c: str, template: str) -> Column:
        return F.format_string(template, F.col(c).cast("double"))

    lines = F.concat_ws(
        "\n",
        median("months_on_platform", "* months selling on the platform: %.0f"),
        F.concat(F.lit("* sales per month: "), money_text(F.col("gross_sales_pre_avg_monthly"))),
        median("gross_sales_trend", "* slope of sales: %.2f"),
        F.concat(F.lit("* refunded orders: "), pct_text(F.col("refund_rate") * 100)),
        median("customer_rating", "* stars from customers: %.1f"),
        median("avg_monthly_txn_count", "* orders per month: %.0f"),
        median("active_listings", "* items on offer: %.0f"),
        median("zero_sales_days_last_90d", "* days in the last 90 with nothing sold: %.0f"),
    )
    return wide.select("partner_id", lines.alias("icp_checklist"))


def weekly_digest(
    snapshot: DataFrame,
    originations: DataFrame,
    ranked_top: DataFrame,
    avg_uplift: DataFrame,
    checklist: DataFrame,
    as_of: dt.date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Report text per partner: the week's and the programme's figures, the
    leading loans (one sentence when there are fewer than three, or none), and
    the profile that such loans had before funding."""
    lines = ranked_top.filter(F.col("uplift_rank") <= policy.top_uplift_k).select(
        "partner_id",
        "uplift_rank",
        F.format_string(
            "#%d %s, %s: sales %+.1f%%, repaying at %.2f times the plan",
            F.col("uplift_rank"), strip_ws(F.col("merchant_name")), F.col("country"), F.col("sales_uplift_pct"),
            F.col("repayment_pace"),
        ).alias("line"),
    )
    ranking = lines.groupBy("partner_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("uplift_rank", "line"))), lambda s: s["line"]), "\n")
        .alias("top_lines")
    )
    j = (
        snapshot.join(originations, "partner_id")
        .join(avg_uplift, "partner_id")
        .join(ranking, "partner_id", "left")
        .join(checklist, "partner_id", "left")
    )
    count, mean = F.col("top_count"), F.col("avg_uplift_pct")
    use_list = count >= policy.digest_list_min
    leaders = (
        F.when(use_list, F.concat(
            F.format_string("BEST GROWTH SINCE FUNDING (%d loans, mean %+.1f%%)\n", count, mean), F.col("top_lines")
        ))
        .when(count > 0, F.format_string("Loans that meet every growth and repayment goal: %d, with sales up %.1f%% on average.", count, mean))
        .otherwise(F.lit("No loan meets every growth and repayment goal yet."))
    )
    # without top performers the profile comes from the partner's other growing loans
    source = F.when(count > 0, F.lit("before funding, the loans above had, at the median:")).otherwise(
        F.lit("loans with growing sales had, at the median, before funding:")
    )

    def figure(label: str, value: Column) -> Column:
        return F.concat(F.lit(f"{label}: "), value)

    text = F.concat_ws(
        "\n\n",
        F.concat(strip_ws(F.col("partner_name")), F.lit(f" | lending report | seven days to {as_of.isoformat()}")),
        F.concat_ws(
            "\n",
            F.lit("THE WEEK"),
            figure("Weekly gross sales", money_text(F.col("weekly_gross_sales"))),
            figure("Consistency", pct_text(F.col("weekly_consistency_pct"))),
            figure("New loans", F.col("new_loans").cast("string")),
            F.lit("THE PROGRAMME"),
            figure("Approval rate", pct_text(F.col("approval_rate_pct"))),
            figure("Active merchants", F.col("active_merchants").cast("string")),
            figure("Revenue share to date", money_text(F.col("revenue_share"))),
        ),
        leaders,
        F.when(F.col("icp_checklist").isNotNull(), F.concat(F.lit("PROFILE: "), source, F.lit("\n"), F.col("icp_checklist"))),
    )
    return j.select(
        "partner_id", F.lit(as_of).alias("report_date"), "top_count", (~use_list).alias("uses_summary"), text.alias("digest")
    )


def whatsapp_recipient(phone: Column) -> Column:
    """Channel address for a phone number: blanks stripped, channel prefix added if missing."""
    p = strip_ws(phone)
    return F.when(p.startswith("whatsapp:"), p).otherwise(F.concat(F.lit("whatsapp:"), p))


def delivery_outbox(digests: DataFrame, partners: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Messages to send: one row per digest chunk and recipient; sends nothing."""
    chunks = chunk_messages(
        digests.select("partner_id", "report_date", "digest"), "partner_id", "digest", policy.chunk_max_len,
        keep=("report_date",),
    )
    # a digest has a handful of chunks, so the window per partner is small
    chunks = chunks.withColumn("chunk_count", F.count(F.lit(1)).over(Window.partitionBy("partner_id")))
    contacts = partners.filter(F.col("contact_whatsapp").isNotNull()).select(
        "partner_id", whatsapp_recipient(F.col("contact_whatsapp")).alias("recipient")
    )
    out = chunks.join(F.broadcast(contacts), "partner_id")
    return out.select(
        "partner_id", "report_date", "recipient", "seq", "chunk_count", F.col("chunk").alias("body"), "chunk_len"
    )


def partner_payload(
    snapshot: DataFrame,
    partition: DataFrame,
    ranked_top: DataFrame,
    profile: DataFrame,
    digests: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Per-partner payload: KPIs, class counts, the first top performers of
    ``ranked_top``, ICP summary and a digest excerpt."""
    top = ranked_top.groupBy("partner_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct("uplift_rank", "financing_id", "merchant_id", "merchant_name", "sales_uplift_pct", "repayment_pace")
            )
        ).alias("top_performers")
    )
    icp = profile.groupBy("partner_id").agg(
        F.array_sort(
            F.collect_list(F.struct("feature", "n", "min_value", "median_value", "mean_value", "max_value"))
        ).alias("icp")
    )
    excerpt = F.concat(F.substring(F.col("digest"), 1, 600), F.lit("..."))
    j = (
        snapshot.join(partition, "partner_id")
        .join(top, "partner_id", "left")
        .join(icp, "partner_id", "left")
        .join(digests.select("partner_id", "report_date", excerpt.alias("digest_excerpt")), "partner_id")
    )
    kpis = F.struct(
        "revenue_share", "total_applications", "approved", "denied", "approval_rate_pct", "active_merchants",
        "selling_merchants", "weekly_gross_sales", "weekly_consistency_pct", "top_denial_reasons",
    )
    classes = F.struct("risk", "top", "neutral", "total", "growth_territory")
    return j.select(
        "partner_id",
        "partner_name",
        "report_date",
        kpis.alias("kpis"),
        classes.alias("classes"),
        F.coalesce("top_performers", F.array()).alias("top_performers"),
        F.coalesce("icp", F.array()).alias("icp"),
        "digest_excerpt",
    )


def conversation_context(
    conversations: DataFrame,
    digests: DataFrame,
    kpis: DataFrame,
    checklist: DataFrame,
    context_top: DataFrame,
    messages: DataFrame,
) -> DataFrame:
    """What a reply in each conversation can rest on: the last digest that the
    partner got, the KPIs of that week, the ideal profile, five top-performer
    lines and the conversation's latest messages.

    ``conversations`` has the week of that digest, null where there was none yet;
    ``kpis`` has one row per partner and week."""
    lines = context_top.select(
        "partner_id",
        "context_rank",
        F.format_string(
            "%d. %s - %s - pace %.2fx - uplift %+.1f%% - %s",
            F.col("context_rank"),
            strip_ws(F.col("merchant_name")),
            F.regexp_replace(F.col("segment"), "_", " "),
            F.col("repayment_pace"),
            F.col("sales_uplift_pct"),
            F.col("credit_label"),
        ).alias("line"),
    ).groupBy("partner_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("context_rank", "line"))), lambda s: s["line"]).alias(
            "top_lines"
        )
    )
    figures = kpis.select(
        "partner_id",
        F.col("report_date").alias("report_week"),
        F.struct(
            "revenue_share", "approval_rate_pct", "active_merchants", "weekly_gross_sales", "weekly_consistency_pct"
        ).alias("kpis"),
    )
    history = messages.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "role", "text"))).alias("messages")
    )
    week = ["partner_id", "report_week"]
    return (
        conversations.join(digests.select(*week, "digest"), week, "left")
        .join(figures, week, "left")
        .join(checklist, "partner_id", "left")
        .join(lines, "partner_id", "left")
        .join(history, "conv_id", "left")
        .select(
            "conv_id", "partner_id", "last_message_at", "report_week", "digest", "icp_checklist", "kpis",
            F.coalesce("top_lines", F.array()).alias("top_lines"),
            F.coalesce("messages", F.array()).alias("messages"),
        )
    )


def experiment_lift(
    assignments: DataFrame, applications: DataFrame, financings: DataFrame, as_of: dt.date, weeks: int = 8
) -> DataFrame:
    """What the weekly digest changes: growth of approval rate and revenue share
    in the partners that get it (``treatment``) against those that don't (``control``).

    Each partner's ``weeks`` weeks count from its own start date and are held against
    as many weeks before.  A partner whose weeks aren't over by ``as_of`` is left out.
    Growth is null where there was nothing before."""
    days = 7 * weeks
    over = F.date_add("start_date", days - 1) <= F.lit(as_of)
    groups = F.broadcast(assignments.filter(over).select("partner_id", "test_group", "start_date"))

    def during(rows: DataFrame, day: str, *values: Column) -> DataFrame:
        since = F.datediff(day, "start_date")
        joined = rows.join(groups, "partner_id").filter((since >= -days) & (since < days))
        return joined.groupBy("test_group", (since >= 0).alias("during")).agg(*values)

    rate = F.try_divide(F.count_if(F.col("status") == "APPROVED") * 100.0, F.count(F.lit(1)))
    values = during(applications, "applied_at", F.lit("approval_rate_pct").alias("metric"), rate.alias("value")).unionByName(
        during(financings, "disbursement_date", F.lit("revenue_share").alias("metric"), F.sum("partner_revenue_share").cast("double").alias("value"))
    )

    def of(group: str, later: bool) -> Column:
        return F.max(F.when((F.col("test_group") == group) & (F.col("during") == F.lit(later)), F.col("value")))

    names = {f"{g}_{p}": of(g, later) for g in ("treatment", "control") for p, later in (("before", False), ("during", True))}
    out = values.groupBy("metric").agg(*(v.alias(k) for k, v in names.items()))
    for g in ("treatment", "control"):
        before = F.col(f"{g}_before")
        growth = F.try_divide(F.col(f"{g}_during") - before, before) * 100
        out = out.withColumn(f"{g}_growth_pct", F.round(growth, 1))
    return out.withColumn("lift_pct", F.round(F.col("treatment_growth_pct") - F.col("control_growth_pct"), 1))
