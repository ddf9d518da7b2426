"""Data quality: declared-rule violations, quarantine of bad sales rows and
reconciliations between the operational ledger, the warehouse copy and the
repayment event stream."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import utc_date, utc_day_start
from lendscope.operators.sales import arrival_order, first_arrival
from lendscope.operators.signals import distinct_events, latest_partner_rate
from lendscope.schemas import MONEY


def _dup_excess(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows beyond the first per key value, as a one-row frame."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c")).agg(
        F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("n")
    )


def _orphans(df: DataFrame, col: str, ref: DataFrame, ref_col: str, small_ref: bool = False) -> DataFrame:
    """Rows whose value matches no key of ``ref``.  ``small_ref`` marks a
    partner-grained reference, broadcast so a partner holding a large share of
    the rows is not sent to one task."""
    keys = ref.select(F.col(ref_col).alias(col)).distinct()
    if small_ref:
        keys = F.broadcast(keys)
    return df.join(keys, col, "left_anti").agg(F.count(F.lit(1)).alias("n"))


def _sales_checks(sales: DataFrame, financings: DataFrame, merchants: DataFrame) -> list:
    """The four rules on the sales feed in two passes: one aggregation by
    merchant-day for duplicates and missing arrival times, one flagged join
    for both missing references."""
    per_key = sales.groupBy("merchant_id", "sale_date").agg(
        F.count(F.lit(1)).alias("_c"), F.count_if(F.col("created_at").isNull()).alias("_nulls")
    )
    keyed = per_key.agg(
        F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("dup"), F.coalesce(F.sum("_nulls"), F.lit(0)).alias("nul")
    )
    fin = financings.select("financing_id").distinct().withColumn("_f", F.lit(True))
    mer = merchants.select("merchant_id").distinct().withColumn("_m", F.lit(True))
    refs = (
        sales.select("financing_id", "merchant_id")
        .join(fin, "financing_id", "left")
        .join(mer, "merchant_id", "left")
        .agg(F.count_if(F.col("_f").isNull()).alias("fin"), F.count_if(F.col("_m").isNull()).alias("mer"))
    )
    def rows(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
        structs = [
            F.struct(F.lit("daily_sales").alias("table_name"), F.lit(rule).alias("rule"), F.col(c).cast("bigint").alias("n"))
            for rule, c in pairs
        ]
        return df.select(F.inline(F.array(*structs)))

    return [
        rows(keyed, [("duplicate_key", "dup"), ("null_created_at", "nul")]),
        rows(refs, [("orphan_financing", "fin"), ("orphan_merchant", "mer")]),
    ]


def constraint_violations(
    partners: DataFrame,
    merchants: DataFrame,
    financings: DataFrame,
    sales: DataFrame,
    applications: DataFrame,
) -> DataFrame:
    """One row per declared rule with the number of violating rows (zeros kept)."""
    checks = [
        ("merchants", "duplicate_key", _dup_excess(merchants, ["merchant_id"])),
        ("merchants", "orphan_partner", _orphans(merchants, "partner_id", partners, "partner_id", True)),
        ("financings", "duplicate_key", _dup_excess(financings, ["financing_id"])),
        ("financings", "orphan_merchant", _orphans(financings, "merchant_id", merchants, "merchant_id")),
        ("financings", "orphan_partner", _orphans(financings, "partner_id", partners, "partner_id", True)),
        ("credit_applications", "orphan_partner", _orphans(applications, "partner_id", partners, "partner_id", True)),
        ("credit_applications", "null_merchant", applications.agg(F.count_if(F.col("merchant_id").isNull()).alias("n"))),
    ]
    frames = [df.select(F.lit(t).alias("table_name"), F.lit(r).alias("rule"), F.col("n").cast("bigint")) for t, r, df in checks]
    frames += _sales_checks(sales, financings, merchants)
    return reduce(DataFrame.unionByName, frames)


QUARANTINE_RULES = (
    "unknown_financing",
    "merchant_mismatch",
    "future_date",
    "negative_amount",
    "repayment_exceeds_sales",
    "replay",
)


def validate_sales(sales: DataFrame, financings: DataFrame, as_of: dt.date) -> DataFrame:
    """Every sales row with the first rule it fails (NULL reason when valid)."""
    loans = financings.select("financing_id", F.col("merchant_id").alias("_loan_merchant"))
    w = Window.partitionBy("merchant_id", "sale_date").orderBy(*arrival_order())
    rows = sales.repartition("merchant_id").withColumn("_arrival", F.row_number().over(w))
    rows = rows.join(loans, "financing_id", "left")
    reason = (
        F.when(F.col("_loan_merchant").isNull(), F.lit("unknown_financing"))
        .when(F.col("_loan_merchant") != F.col("merchant_id"), F.lit("merchant_mismatch"))
        .when(F.col("sale_date") > F.lit(as_of), F.lit("future_date"))
        .when((F.col("gross_sales") < 0) | (F.col("repayment_amount") < 0), F.lit("negative_amount"))
        .when(F.col("repayment_amount") > F.col("gross_sales"), F.lit("repayment_exceeds_sales"))
        .when(F.col("_arrival") > 1, F.lit("replay"))
    )
    return rows.withColumn("reason", reason).drop("_loan_merchant", "_arrival")


def loan_model_drift(financings: DataFrame, wh_financings: DataFrame) -> DataFrame:
    """Loans whose operational and warehouse records disagree or exist on one side only."""
    op = financings.select(
        "financing_id",
        F.col("status").alias("operational_status"),
        F.col("loan_amount").alias("_op_amount"),
        F.col("total_repayment_amount").alias("_op_total"),
        (F.col("repayment_rate") * 100).alias("_op_rate"),
        F.col("partner_id").alias("_op_partner"),
        F.col("merchant_id").alias("_op_merchant"),
        F.lit(True).alias("_in_op"),
    )
    wh = wh_financings.select(
        "financing_id",
        F.col("status").alias("warehouse_status"),
        F.col("disbursed_amount").alias("_wh_amount"),
        F.col("total_repayment_amount").alias("_wh_total"),
        F.col("repayment_rate_pct").alias("_wh_rate"),
        F.col("partner_id").alias("_wh_partner"),
        F.col("external_merchant_id").alias("_wh_merchant"),
        F.lit(True).alias("_in_wh"),
    )
    j = op.join(wh, "financing_id", "full")

    def differs(name: str, a: str, b: str) -> Column:
        return F.when(~F.coalesce(F.col(a) == F.col(b), F.lit(False)), F.lit(name))

    diffs = F.concat_ws(
        ",",
        differs("status", "operational_status", "warehouse_status"),
        differs("amount", "_op_amount", "_wh_amount"),
        differs("total", "_op_total", "_wh_total"),
        differs("rate", "_op_rate", "_wh_rate"),
        differs("partner", "_op_partner", "_wh_partner"),
        differs("merchant", "_op_merchant", "_wh_merchant"),
    )
    issue = (
        F.when(F.col("_in_wh").isNull(), F.lit("missing_in_warehouse"))
        .when(F.col("_in_op").isNull(), F.lit("missing_in_operational"))
        .otherwise(F.nullif(diffs, F.lit("")))
    )
    return j.select("financing_id", "operational_status", "warehouse_status", issue.alias("issue")).filter(
        F.col("issue").isNotNull()
    )


def balance_reconciliation(
    financings: DataFrame, ledger_rows: DataFrame, collections: DataFrame, as_of: dt.date
) -> DataFrame:
    """Stored repaid amount against ledger repayments and the last reported balance."""
    repaid = ledger_rows.groupBy("financing_id").agg(F.sum("repayment_amount").alias("_ledger"))
    end = utc_day_start(as_of + dt.timedelta(days=1))
    reported = (
        collections.filter(F.col("collected_at") < end)
        .groupBy("financing_id")
        .agg(
            F.max_by(
                "remaining_balance", F.struct(F.col("collected_at"), (-F.col("remaining_balance")).alias("_nb"))
            ).alias("reported_balance")
        )
    )
    j = financings.select("financing_id", "amount_repaid", "total_repayment_amount").join(
        repaid, "financing_id", "left"
    ).join(reported, "financing_id", "left")
    ledger = F.coalesce(F.col("_ledger"), F.lit(0)).cast(MONEY)
    return j.select(
        "financing_id",
        "amount_repaid",
        ledger.alias("ledger_repaid"),
        (F.col("amount_repaid") - ledger).cast(MONEY).alias("stored_gap"),
        "reported_balance",
        (F.col("total_repayment_amount") - F.col("reported_balance")).cast(MONEY).alias("implied_repaid"),
    )


def collection_sales_reconciliation(collections: DataFrame, sales: DataFrame) -> DataFrame:
    """Per loan and day: repayments in the event stream against the sales ledger."""
    stream = distinct_events(collections).groupBy(
        "financing_id", utc_date(F.col("collected_at")).alias("day")
    ).agg(F.sum("repayment_amount").alias("_s"))
    ledger = first_arrival(sales).groupBy("financing_id", F.col("sale_date").alias("day")).agg(
        F.sum("repayment_amount").alias("_l")
    )
    j = stream.join(ledger, ["financing_id", "day"], "full")
    s = F.coalesce(F.col("_s"), F.lit(0)).cast(MONEY)
    lg = F.coalesce(F.col("_l"), F.lit(0)).cast(MONEY)
    diff = (s - lg).cast(MONEY)
    status = (
        F.when(diff == 0, F.lit("match"))
        .when(F.col("_l").isNull(), F.lit("stream_only"))
        .when(F.col("_s").isNull(), F.lit("ledger_only"))
        .otherwise(F.lit("mismatch"))
    )
    return j.select(
        "financing_id", "day", s.alias("stream_repaid"), lg.alias("ledger_repaid"), diff.alias("difference"),
        status.alias("status"),
    )


def partner_rate_conflicts(partners: DataFrame, partner_config: DataFrame) -> DataFrame:
    """Partners whose configured rate is missing, repeated or different."""
    cfg = latest_partner_rate(partner_config)
    j = partners.select("partner_id", F.col("rev_share_rate").alias("partner_rate")).join(cfg, "partner_id", "left")
    rows = F.coalesce(F.col("config_rows"), F.lit(0).cast("bigint"))
    issue = (
        F.when(rows == 0, F.lit("missing_config"))
        .when(~F.coalesce(F.col("rate") == F.col("partner_rate"), F.lit(False)), F.lit("rate_mismatch"))
        .when(rows > 1, F.lit("several_configs"))
    )
    return j.select(
        "partner_id", rows.alias("config_rows"), "partner_rate", F.col("rate").alias("latest_rate"), issue.alias("issue")
    ).filter(F.col("issue").isNotNull())


def load_summary(tables: dict[str, DataFrame], as_of: dt.date, week_days: int = 7) -> DataFrame:
    """Row counts and distinct keys of the operational tables, plus the
    trailing week's first-arrival sales."""
    keys = {
        "partners": ["partner_id"],
        "merchants": ["merchant_id"],
        "financings": ["financing_id"],
        "daily_sales": ["merchant_id", "sale_date"],
        "credit_applications": ["application_id"],
    }
    frames = []
    for name, k in keys.items():
        df = tables[name]
        per_key = df.groupBy(*k).agg(F.count(F.lit(1)).alias("_c"))
        counts = per_key.agg(
            F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_keys"),
        )
        frames.append(counts.select(F.lit(name).alias("table_name"), "row_count", "distinct_keys"))
    counts = reduce(DataFrame.unionByName, frames)
    start = as_of - dt.timedelta(days=week_days)
    sales = tables["daily_sales"].filter(F.col("sale_date").between(F.lit(start), F.lit(as_of)))
    week = first_arrival(sales).select(F.coalesce(F.sum("gross_sales"), F.lit(0)).cast(MONEY)).scalar()
    return counts.withColumn(
        "trailing_week_sales", F.when(F.col("table_name") == "daily_sales", week).cast(MONEY)
    )
