"""Declared schemas of every input table.

Tables are always read with these schemas, never inferred, so a type drift in
a landed file fails the scan instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
RATE = DecimalType(9, 6)


def _schema(*fields: tuple[str, DataType, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


S, L, I, D, B = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType()
DATE, TS = DateType(), TimestampType()

PARTNERS = _schema(
    ("partner_id", L, False),
    ("partner_name", S, False),
    ("rev_share_rate", RATE, False),
    ("contact_name", S, True),
    ("contact_whatsapp", S, True),
    ("contact_email", S, True),
    ("created_at", DATE, True),
)

PARTNER_CONFIG = _schema(
    ("partner_id", L, False),
    ("rev_share_rate", RATE, True),
    ("updated_at", TS, True),
)

MERCHANTS = _schema(
    ("merchant_id", S, False),
    ("partner_id", L, False),
    ("merchant_name", S, False),
    ("segment", S, False),
    ("country", S, False),
    ("city", S, False),
    ("business_type", S, False),
    ("platform_join_date", DATE, False),
    ("active_listings", I, True),
    ("customer_rating", D, True),
    ("avg_order_size", MONEY, True),
    ("refund_rate", D, True),
    ("zero_sales_days_last_90d", I, True),
    ("avg_monthly_txn_count", I, True),
    ("gross_sales_trend", D, True),
    ("peak_season_months", S, True),
    ("created_at", DATE, True),
)

FINANCINGS = _schema(
    ("financing_id", S, False),
    ("merchant_id", S, False),
    ("partner_id", L, False),
    ("loan_amount", MONEY, False),
    ("total_repayment_amount", MONEY, False),
    ("repayment_rate", RATE, False),
    ("fixed_fee", MONEY, False),
    ("status", S, False),
    ("disbursement_date", DATE, False),
    ("expected_days", I, False),
    ("days_since_disbursement", I, False),
    ("amount_repaid", MONEY, False),
    ("is_first_credit", B, False),
    ("total_prior_credits", I, False),
    ("first_credit_date", DATE, True),
    ("partner_revenue_share", MONEY, False),
    ("gross_sales_pre_30d", MONEY, True),
    ("gross_sales_pre_90d", MONEY, True),
    ("gross_sales_pre_180d", MONEY, True),
    ("gross_sales_pre_avg_monthly", MONEY, True),
    ("created_at", DATE, True),
)

DAILY_SALES = _schema(
    ("id", L, False),
    ("merchant_id", S, False),
    ("partner_id", L, False),
    ("financing_id", S, False),
    ("sale_date", DATE, False),
    ("gross_sales", MONEY, False),
    ("repayment_amount", MONEY, False),
    ("has_direct_gross_sales", B, False),
    ("created_at", TS, True),
)

CREDIT_APPLICATIONS = _schema(
    ("application_id", L, False),
    ("partner_id", L, False),
    ("merchant_id", S, True),
    ("applied_at", DATE, False),
    ("status", S, False),
    ("denial_reason", S, True),
)

COLLECTIONS = _schema(
    ("financing_id", S, False),
    ("collected_at", TS, False),
    ("repayment_amount", MONEY, False),
    ("remaining_balance", MONEY, False),
    ("gmv_reported", MONEY, True),
    ("received_at", TS, False),
)

WH_FINANCINGS = _schema(
    ("financing_id", S, False),
    ("partner_id", L, True),
    ("external_merchant_id", S, True),
    ("disbursed_amount", MONEY, True),
    ("total_repayment_amount", MONEY, True),
    ("repayment_rate_pct", RATE, True),
    ("fixed_fee", MONEY, True),
    ("currency", S, True),
    ("status", S, True),
    ("created_at", TS, True),
    ("due_date", DATE, True),
    ("expected_weeks", I, True),
)

MERCHANT_PROFILES = _schema(
    ("partner_id", L, False),
    ("external_merchant_id", S, False),
    ("name", S, True),
    ("segment", S, True),
    ("country", S, True),
    ("city", S, True),
    ("business_type", S, True),
    ("months_on_platform", I, True),
    ("gmv_avg_monthly", MONEY, True),
    ("gmv_last_30d", MONEY, True),
    ("gmv_last_90d", MONEY, True),
    ("gmv_last_180d", MONEY, True),
    ("gmv_trend_coefficient", D, True),
    ("avg_monthly_txn_count", I, True),
    ("avg_txn_size", MONEY, True),
    ("refund_rate", D, True),
    ("sales_consistency_score", D, True),
    ("zero_sales_days_last_90d", I, True),
    ("active_listings", I, True),
    ("customer_rating", D, True),
    ("peak_season_months", ArrayType(I), True),
)

APPLICANTS = _schema(
    ("merchant_id", S, False),
    ("partner_id", L, False),
    ("merchant_name", S, False),
    ("segment", S, False),
    ("country", S, False),
    ("city", S, False),
    ("business_type", S, False),
    ("months_on_platform", I, True),
    ("gross_sales_monthly", MONEY, True),
    ("customer_rating", D, True),
    ("refund_rate", D, True),
    ("zero_sales_days_last_90d", I, True),
    ("avg_monthly_txn_count", I, True),
    ("active_listings", I, True),
    ("gross_sales_trend", D, True),
    ("loan_multiple", D, False),
    ("expected_days", I, False),
    ("submitted_at", TS, False),
)

IMPORTED_MERCHANT = _schema(
    ("merchant_id", S, True),
    ("merchant_name", S, True),
    ("segment", S, True),
    ("country", S, True),
    ("city", S, True),
    ("business_type", S, True),
    ("months_on_platform", I, True),
    ("active_listings", I, True),
    ("customer_rating", D, True),
    ("avg_order_size", D, True),
    ("refund_rate", D, True),
    ("zero_sales_days_last_90d", I, True),
    ("avg_monthly_txn_count", I, True),
    ("gross_sales_trend", D, True),
    ("peak_season_months", ArrayType(I), True),
    ("gross_sales_pre_avg_monthly", D, True),
    ("loan_amount", D, True),
    ("total_repayment_amount", D, True),
    ("financing_status", S, True),
    ("disbursement_date", S, True),
    ("expected_days", I, True),
    ("days_since_disbursement", I, True),
    ("amount_repaid", D, True),
    ("is_first_credit", B, True),
    ("total_prior_credits", I, True),
    ("partner_revenue_share", D, True),
)

PORTFOLIO_IMPORTS = _schema(
    ("import_id", L, False),
    ("partner_id", L, False),
    ("partner_name", S, True),
    ("rev_share_rate", RATE, True),
    ("received_at", TS, False),
    ("merchants", ArrayType(IMPORTED_MERCHANT), False),
)

DELIVERIES = _schema(
    ("delivery_id", L, False),
    ("partner_id", L, False),
    ("report_week", DATE, False),
    ("recipient", S, False),
    ("event", S, False),
    ("event_at", TS, False),
    ("chunk_seq", I, True),
    ("body", S, True),
)

CONVERSATIONS = _schema(
    ("conv_id", L, False),
    ("turn", L, True),
    ("role", S, True),
    ("text", S, True),
)

EXPERIMENT_ASSIGNMENTS = _schema(
    ("partner_id", L, False),
    ("test_group", S, False),
    ("start_date", DATE, False),
)

PARTNER_CHATS = _schema(
    ("message_id", L, False),
    ("conv_id", L, False),
    ("partner_id", L, False),
    ("turn", I, False),
    ("role", S, False),
    ("text", S, True),
    ("sent_at", TS, False),
)

DOCUMENTS = _schema(
    ("doc_id", L, False),
    ("text", S, True),
    ("lang", S, True),
    ("source", S, True),
    ("n_chars", L, True),
)

TABLES: dict[str, StructType] = {
    "partners": PARTNERS,
    "partner_config": PARTNER_CONFIG,
    "merchants": MERCHANTS,
    "financings": FINANCINGS,
    "daily_sales": DAILY_SALES,
    "credit_applications": CREDIT_APPLICATIONS,
    "collections": COLLECTIONS,
    "wh_financings": WH_FINANCINGS,
    "merchant_profiles": MERCHANT_PROFILES,
    "applicants": APPLICANTS,
    "portfolio_imports": PORTFOLIO_IMPORTS,
    "deliveries": DELIVERIES,
    "conversations": CONVERSATIONS,
    "documents": DOCUMENTS,
    "experiment_assignments": EXPERIMENT_ASSIGNMENTS,
    "partner_chats": PARTNER_CHATS,
}

# Keys the operational schema declares unique.
KEYS: dict[str, tuple[str, ...]] = {
    "partners": ("partner_id",),
    "merchants": ("merchant_id",),
    "financings": ("financing_id",),
    "daily_sales": ("merchant_id", "sale_date"),
    "credit_applications": ("application_id",),
}
