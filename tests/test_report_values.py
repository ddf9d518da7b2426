"""Report outputs of small hand-built inputs."""

import datetime as dt
from decimal import Decimal as D

import pytest

from lendscope.operators import quality, reports

DAY = dt.date(2024, 6, 30)


def test_reconciliation_status(spark):
    at, day = dt.datetime(2024, 6, 1, 12), dt.date(2024, 6, 1)
    collections = spark.createDataFrame(
        [("F1", at, D(5), D(1), None, at), ("F3", at, D(7), D(1), None, at)],
        "financing_id string, collected_at timestamp, repayment_amount decimal(18,2), remaining_balance decimal(18,2), "
        "gmv_reported decimal(18,2), received_at timestamp",
    )
    sales = spark.createDataFrame(
        [(1, "M1", "F1", day, D(5), at), (2, "M2", "F2", day, D(0), at), (3, "M4", "F4", day, D(9), at)],
        "id long, merchant_id string, financing_id string, sale_date date, repayment_amount decimal(18,2), created_at timestamp",
    )
    got = {r.financing_id: r.status for r in quality.collection_sales_reconciliation(collections, sales).collect()}
    assert got == {"F1": "match", "F2": "match", "F3": "stream_only", "F4": "ledger_only"}


@pytest.fixture(scope="module")
def digests(spark):
    snapshot = spark.createDataFrame(
        [(k, f" P{k} ", 10.5, 80.0, 50.0, 7, 99.0) for k in (0, 2, 3)],
        "partner_id long, partner_name string, weekly_gross_sales double, weekly_consistency_pct double, "
        "approval_rate_pct double, active_merchants long, revenue_share double",
    )
    new = spark.createDataFrame([(k, 1) for k in (0, 2, 3)], "partner_id long, new_loans long")
    top = spark.createDataFrame(
        [(k, i + 1, f"m{i}", "MX", 30.0 + i, 1.2) for k in (2, 3) for i in range(k)],
        "partner_id long, uplift_rank int, merchant_name string, country string, sales_uplift_pct double, repayment_pace double",
    )
    mean = spark.createDataFrame([(0, 0, 0.0), (2, 2, 30.5), (3, 3, 31.0)], "partner_id long, top_count long, avg_uplift_pct double")
    profile = spark.createDataFrame([(k, "* x") for k in (0, 2, 3)], "partner_id long, icp_checklist string")
    return {r.partner_id: r for r in reports.weekly_digest(snapshot, new, top, mean, profile, DAY).collect()}


def test_digest_without_top_performers_claims_none(digests):
    text = digests[0].digest
    assert digests[0].uses_summary and "No loan meets" in text and "loans with growing sales" in text
    assert "loans above" not in text and "0.0% on average" not in text


def test_digest_with_few_top_performers_has_one_sentence(digests):
    assert digests[2].uses_summary and "goal: 2, with sales up 30.5% on average" in digests[2].digest
    assert "#1" not in digests[2].digest


def test_digest_with_enough_top_performers_lists_them(digests):
    text = digests[3].digest
    assert not digests[3].uses_summary and "(3 loans, mean +31.0%)" in text
    assert "#1 m0, MX: sales +30.0%, repaying at 1.20 times the plan" in text and "#3 m2" in text
