"""Hand-built rows for the business rules, including odd rows."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from lendscope import schemas
from lendscope.operators import kpis, portfolio
from lendscope.operators.sales import first_arrival

AS_OF = dt.date(2024, 6, 30)
UTC = dt.timezone.utc


def ts(day, hour=0):
    return dt.datetime(2024, 6, day, hour, tzinfo=UTC)


def sales_rows(spark, rows):
    full = [
        (i, m, 1001, f, d, D(g), D(r), direct, c) for (i, m, f, d, g, r, direct, c) in rows
    ]
    return spark.createDataFrame(full, schemas.DAILY_SALES)


def test_first_arrival_prefers_earliest_then_lowest_id_and_null_last(spark):
    rows = [
        (5, "M1", "F1", dt.date(2024, 6, 1), "10.00", "1.00", False, None),
        (7, "M1", "F1", dt.date(2024, 6, 1), "20.00", "2.00", False, ts(2)),
        (6, "M1", "F1", dt.date(2024, 6, 1), "30.00", "3.00", False, ts(2)),
        (9, "M1", "F1", dt.date(2024, 6, 2), "40.00", "4.00", False, None),
        (8, "M1", "F1", dt.date(2024, 6, 2), "50.00", "5.00", False, None),
    ]
    got = {r.sale_date: r.id for r in first_arrival(sales_rows(spark, rows)).collect()}
    assert got == {dt.date(2024, 6, 1): 6, dt.date(2024, 6, 2): 8}


def loans(spark, rows):
    base = dict(
        financing_id="F1", merchant_id="M1", partner_id=1001, loan_amount=D("1000.00"),
        total_repayment_amount=D("1170.00"), repayment_rate=D("0.140000"), fixed_fee=D("170.00"), status="ACTIVE",
        disbursement_date=dt.date(2024, 6, 1), expected_days=100, days_since_disbursement=10,
        amount_repaid=D("117.00"), is_first_credit=True, total_prior_credits=0, first_credit_date=None,
        partner_revenue_share=D("25.00"), gross_sales_pre_30d=None, gross_sales_pre_90d=None,
        gross_sales_pre_180d=None, gross_sales_pre_avg_monthly=D("300.00"), created_at=None,
    )
    out = []
    for r in rows:
        d = dict(base, **r)
        out.append(tuple(d[f] for f in schemas.FINANCINGS.fieldNames()))
    return spark.createDataFrame(out, schemas.FINANCINGS)


def test_pace_and_uplift_edges(spark):
    f = loans(
        spark,
        [
            dict(financing_id="F1"),  # pace (117/10)/(1170/100) = 1.00
            dict(financing_id="F2", days_since_disbursement=0),
            dict(financing_id="F3", expected_days=0),
            dict(financing_id="F4", amount_repaid=D("128.70")),  # exactly 1.10
            dict(financing_id="F5", gross_sales_pre_avg_monthly=None),
            dict(financing_id="F6", gross_sales_pre_avg_monthly=D("0.00")),
        ],
    )
    post = f.select("financing_id", F.lit(D("900.00")).cast(schemas.MONEY).alias("sales_post"), "gross_sales_pre_avg_monthly")
    got = {
        r.financing_id: (r.p, r.u)
        for r in f.join(post.drop("gross_sales_pre_avg_monthly"), "financing_id")
        .select(
            "financing_id",
            portfolio.repayment_pace().alias("p"),
            portfolio.sales_uplift(F.col("sales_post"), F.col("gross_sales_pre_avg_monthly")).alias("u"),
        )
        .collect()
    }
    assert got["F1"] == (1.0, 0.0)
    assert got["F2"][0] == 0.0 and got["F3"][0] == 0.0
    assert got["F4"][0] == 1.1
    assert got["F5"][1] == 29900.0 and got["F6"][1] == 29900.0


def test_classes_partition_the_portfolio(spark, sf001):
    from lendscope.plans.book import Book

    b = Book(spark, sf001)
    c = portfolio.classify(b.portfolio)
    assert c.count() == b.portfolio.count()
    assert c.filter(F.col("class").isNull()).count() == 0
    part = portfolio.portfolio_partition(b.t.partners, c).collect()
    assert all(r.risk + r.top + r.neutral == r.total for r in part)
    assert len(part) == b.t.partners.count()


def test_one_partner_run_equals_its_slice(spark, sf001):
    from lendscope.plans.book import Book

    b = Book(spark, sf001)
    full = {r.financing_id: r for r in b.portfolio.filter("partner_id = 1002").collect()}
    one = portfolio.merchant_portfolio(
        b.t.merchants.filter("partner_id = 1002"), b.t.financings.filter("partner_id = 1002"), b.ledger
    )
    assert {r.financing_id: r for r in one.collect()} == full


def test_weekly_history_rows_equal_single_date_runs(spark, sf001):
    from lendscope.operators.sales import ledger as sales_ledger
    from lendscope.plans.book import Book
    from lendscope.policy import Policy

    b = Book(spark, sf001)
    hist = kpis.weekly_sales_history(b.t.partners, b.t.daily_sales, AS_OF, Policy(history_weeks=3))
    for j in range(3):
        d = AS_OF - dt.timedelta(days=7 * j)
        rows = sales_ledger(b.t.daily_sales, d, d - dt.timedelta(days=7))
        one = kpis.weekly_sales_totals(b.t.partners, rows)
        want = {r.partner_id: (r.selling_merchants, r.weekly_gross_sales, r.consistent_merchants) for r in one.collect()}
        got = {
            r.partner_id: (r.selling_merchants, r.gross_sales, r.seven_day_sellers)
            for r in hist.filter(F.col("report_date") == F.lit(d)).collect()
        }
        assert got == want, d


def test_sales_trend_is_the_difference_of_consecutive_weeks(spark, sf001):
    from lendscope.plans.kpis import partner_sales_trend, weekly_sales_history

    hist = {(r.partner_id, r.report_date): r for r in weekly_sales_history(spark, sf001).collect()}
    for r in partner_sales_trend(spark, sf001).collect():
        prev = hist.get((r.partner_id, r.report_date - dt.timedelta(days=7)))
        if prev is None:
            assert r.sellers_change is None and r.gross_sales_change is None
            continue
        assert r.sellers_change == r.selling_merchants - prev.selling_merchants
        assert r.gross_sales_change == r.gross_sales - prev.gross_sales
        if prev.gross_sales:
            want = float(((r.gross_sales - prev.gross_sales) * 100 / prev.gross_sales).quantize(D("0.1"), "ROUND_HALF_UP"))
            assert r.gross_sales_change_pct == want
        else:
            assert r.gross_sales_change_pct is None


def test_partner_scope_reaches_scan_and_equals_slice(spark, sf001):
    from lendscope.plans.book import Book

    full = Book(spark, sf001)
    one = Book(spark, sf001, partner_ids=[1003])
    plan = one.portfolio._jdf.queryExecution().executedPlan().toString()
    assert "In(partner_id, [1003])" in plan or "EqualTo(partner_id,1003)" in plan
    want = {r.financing_id: r for r in full.portfolio.filter("partner_id = 1003").collect()}
    assert {r.financing_id: r for r in one.portfolio.collect()} == want


def test_payload_json_round_trip(spark, sf0001):
    from lendscope.plans.reports import partner_payload

    out = partner_payload(spark, sf0001)
    rows = out.collect()
    assert len(rows) == spark.read.parquet(f"{sf0001}/partners.parquet").count()
    again = {r.partner_id: r for r in out.collect()}
    assert {r.partner_id: r for r in rows} == again
    assert all(r.digest_excerpt.endswith("...") for r in rows)


def test_missing_json_reads_empty(spark, tmp_path):
    from lendscope.sources.jsonio import read_json, read_portfolio_json

    assert read_json(spark, str(tmp_path / "absent"), schemas.CONVERSATIONS).count() == 0
    assert read_portfolio_json(spark, str(tmp_path / "absent")).count() == 0


def test_portfolio_json_document_imports_like_the_table(spark, sf0001, tmp_path):
    from lendscope.sources import documents
    from lendscope.sources.jsonio import read_portfolio_json

    table = spark.read.schema(schemas.PORTFOLIO_IMPORTS).parquet(f"{sf0001}/portfolio_imports.parquet")
    table.write.json(str(tmp_path / "lines"))
    # one uploaded document per file, as partners send them
    for (import_id,) in table.select("import_id").collect():
        table.filter(F.col("import_id") == import_id).coalesce(1).write.json(str(tmp_path / "docs" / str(import_id)))
    want = {r.merchant_id: r for r in documents.winning_records(table).collect()}
    assert len(want) > 0
    for docs in (
        read_portfolio_json(spark, str(tmp_path / "docs" / "*")),
        read_portfolio_json(spark, str(tmp_path / "lines"), multi_line=False),
    ):
        assert {r.merchant_id: r for r in documents.winning_records(docs).collect()} == want


def test_kpis_for_many_dates_equal_single_date_snapshots(spark, sf001):
    from lendscope.operators.sales import ledger as sales_ledger
    from lendscope.plans.book import Book

    b = Book(spark, sf001)
    dates = [AS_OF, AS_OF - dt.timedelta(days=7), dt.date(2024, 3, 17)]
    keys = b.t.partners.select("partner_id", F.explode(F.array(*[F.lit(d) for d in dates])).alias("report_date"))
    many = {(r.partner_id, r.report_date): r for r in kpis.kpis_at(keys, b.t.financings, b.t.credit_applications, b.t.daily_sales).collect()}
    for d in dates:
        week = sales_ledger(b.t.daily_sales, d, d - dt.timedelta(days=7))
        snap = kpis.partner_snapshot(b.t.partners, b.t.financings, b.t.credit_applications, week, d).collect()
        for s in snap:
            m = many[(s.partner_id, d)]
            assert (m.revenue_share, m.approval_rate_pct, m.active_merchants, m.weekly_gross_sales, m.weekly_consistency_pct) == (
                s.revenue_share, s.approval_rate_pct, s.active_merchants, s.weekly_gross_sales, s.weekly_consistency_pct
            ), (s.partner_id, d)


def test_first_arrival_matches_brute_force_on_random_rows(spark):
    import random

    rng = random.Random(11)
    rows = []
    for i in range(600):
        created = None if rng.random() < 0.2 else ts(rng.randint(1, 3), rng.randint(0, 2))
        rows.append((rng.randint(1, 10**6), f"M{rng.randint(1, 5)}", "F1", dt.date(2024, 6, rng.randint(1, 6)), "1.00", "0.10", False, created))
    ids = [r[0] for r in rows]
    rows = [r for r in rows if ids.count(r[0]) == 1]  # the feed's ids are unique
    want = {}
    for r in rows:
        key = (r[1], r[3])
        rank = (r[7] is None, r[7] or ts(1), r[0])
        if key not in want or rank < want[key][0]:
            want[key] = (rank, r[0])
    got = {(r.merchant_id, r.sale_date): r.id for r in first_arrival(sales_rows(spark, rows)).collect()}
    assert got == {k: v[1] for k, v in want.items()}
