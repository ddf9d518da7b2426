"""Chat context, experiment lift, report input and outbox: values of small hand-built inputs."""

import datetime as dt
from decimal import Decimal as D

from lendscope.operators import reports
from lendscope.plans import reports as jobs
from tests.oracle import duck

DAY = dt.date(2024, 6, 30)
UTC = dt.timezone.utc


def at(month, day, hour=12):
    return dt.datetime(2024, month, day, hour, tzinfo=UTC)


def test_experiment_counts_from_each_start(spark):
    """Made-up partners: 1 and 2 get the digest, 3 and 4 don't, and the weeks of 4 aren't over."""
    starts = {1: dt.date(2024, 3, 3), 2: dt.date(2024, 5, 5), 3: dt.date(2024, 3, 3), 4: dt.date(2024, 5, 10)}
    groups = {1: "treatment", 2: "treatment", 3: "control", 4: "control"}
    assignments = spark.createDataFrame([(p, groups[p], starts[p]) for p in starts], "partner_id long, test_group string, start_date date")

    def day(partner, offset):
        return starts[partner] + dt.timedelta(days=offset)

    decided = [(1, -56, "APPROVED"), (1, -1, "DENIED"), (2, 0, "APPROVED"), (1, 55, "APPROVED"), (2, 55, "DENIED"), (1, 10, "APPROVED")]
    decided += [(1, -57, "APPROVED"), (2, 56, "APPROVED"), (4, 1, "APPROVED"), (3, -5, "APPROVED"), (3, 5, "DENIED"), (9, 0, "DENIED")]
    starts[9] = DAY
    applications = spark.createDataFrame([(p, day(p, o), s) for p, o, s in decided], "partner_id long, applied_at date, status string")
    lent = [(1, -1, 100), (1, 0, 90), (2, 3, 60), (3, 0, 70), (4, 0, 999)]
    loans = spark.createDataFrame([(p, day(p, o), D(v)) for p, o, v in lent], "partner_id long, disbursement_date date, partner_revenue_share decimal(18,2)")
    got = {r.metric: r for r in reports.experiment_lift(assignments, applications, loans, DAY).collect()}
    rate, share = got["approval_rate_pct"], got["revenue_share"]
    assert (rate.treatment_before, rate.treatment_during, rate.treatment_growth_pct) == (50.0, 75.0, 50.0)
    assert (rate.control_before, rate.control_during, rate.control_growth_pct, rate.lift_pct) == (100.0, 0.0, -100.0, 150.0)
    assert (share.treatment_before, share.treatment_during, share.treatment_growth_pct) == (100.0, 150.0, 50.0)
    assert (share.control_before, share.control_during, share.control_growth_pct, share.lift_pct) == (None, 70.0, None, None)


def test_every_chat_finds_its_digest(spark, sf001):
    got = {r.conv_id: (r.partner_id, r.report_week, r.kpis is None) for r in jobs.conversation_context(spark, sf001).collect()}
    con = duck(sf001)
    for table in ("partner_chats", "deliveries"):
        con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{sf001}/{table}.parquet')")
    expected = con.execute("""
        WITH c AS (SELECT conv_id, partner_id, max(sent_at) AS t FROM (
                     SELECT * FROM partner_chats QUALIFY row_number() OVER (PARTITION BY conv_id, turn, role ORDER BY message_id) = 1) GROUP BY ALL),
        d AS (SELECT partner_id, report_week, min(event_at) AS t FROM deliveries WHERE event = 'sent' GROUP BY ALL)
        SELECT conv_id, c.partner_id, max(report_week) FROM c LEFT JOIN d ON d.partner_id = c.partner_id AND d.t <= c.t GROUP BY ALL""").fetchall()
    assert got == {c: (p, w, w is None) for c, p, w in expected}


def test_report_input_nests_the_best_paced_rows(spark):
    snapshot = spark.createDataFrame(
        [(1, "P", 9, 6, 3, 66.7, 4, D("10.50"), 50.0, 5), (2, "Q", 0, 0, 0, 0.0, 0, D(0), 0.0, 0)],
        "partner_id long, partner_name string, total_applications long, approved long, denied long, approval_rate_pct double, "
        "selling_merchants long, weekly_gross_sales decimal(18,2), weekly_consistency_pct double, active_merchants long",
    )
    new = spark.createDataFrame([(1, 2, D(7)), (2, 0, D(0))], "partner_id long, new_loans long, new_revenue_share decimal(18,2)")
    rows = spark.createDataFrame([(1, 2, "F2"), (1, 1, "F1")], "partner_id long, pace_rank int, financing_id string")
    got = {r.partner_id: r for r in reports.report_input(snapshot, new, rows, DAY).collect()}
    assert [(x.pace_rank, x.financing_id) for x in got[1].portfolio] == [(1, "F1"), (2, "F2")] and got[2].portfolio == []
    assert tuple(got[1].funnel) == (9, 6, 3, 66.7)
    assert tuple(got[1].week) == (dt.date(2024, 6, 23), DAY, 4, D("10.50"), 50.0, 2, D(7), 5)


def test_outbox_addresses_every_chunk(spark):
    text = "One sentence. " * 120
    digests = spark.createDataFrame([(1, DAY, text), (2, DAY, "Short."), (3, DAY, "No contact.")], "partner_id long, report_date date, digest string")
    partners = spark.createDataFrame([(1, " +52 1 "), (2, "whatsapp:+57"), (3, None)], "partner_id long, contact_whatsapp string")
    got = sorted(reports.delivery_outbox(digests, partners).collect(), key=lambda r: (r.partner_id, r.seq))
    assert [(r.partner_id, r.recipient, r.seq, r.chunk_count) for r in got] == [
        (1, "whatsapp:+52 1", 1, 2), (1, "whatsapp:+52 1", 2, 2), (2, "whatsapp:+57", 1, 1),
    ]
    assert " ".join(r.body for r in got[:2]).split() == text.split() and all(len(r.body) == r.chunk_len <= 1400 for r in got)
