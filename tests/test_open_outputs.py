"""Jobs without an exact statement: approximate aggregates within their stated
tolerance, digest figures that audit clean, and random texts through the chunker."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F
from lendscope.plans import kpis, portfolio
from lendscope.operators.kpis import kpis_at
from tests.oracle import duck


def test_approx_sellers_within_five_percent(spark, sf001):
    got = {(r.partner_id, r.week_start): r for r in kpis.approx_weekly_sellers(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT partner_id, date_trunc('week', sale_date)::DATE, count(DISTINCT merchant_id), count(*) "
        "FROM daily_sales GROUP BY 1, 2"
    ).fetchall()
    assert len(exact) == len(got)
    for p, w, sellers, rows in exact:
        r = got[(p, w)]
        assert r.row_count == rows
        assert abs(r.approx_sellers - sellers) <= 0.05 * sellers


def test_approx_quantiles_within_one_percent_of_rank(spark, sf001):
    out = portfolio.approx_uplift_quantiles(spark, sf001).collect()
    values = {}
    for r in portfolio.merchant_portfolio(spark, sf001).withColumn("seg", F.lower(F.trim("segment"))).collect():
        values.setdefault((r.partner_id, r.seg), []).append(r.sales_uplift_pct)
    assert len(out) == len(values)
    for r in out:
        vals = sorted(values[(r.partner_id, r.segment)])
        n = len(vals)
        assert r.n == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (r.partner_id, r.segment, q)
