-- Signal row per recent live warehouse loan, ranked within the partner by uplift against the monthly average.
WITH loans AS (
  SELECT * FROM wh_financings
  WHERE status IN ('ACTIVE','PAID') AND created_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
    AND created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
),
e AS (SELECT DISTINCT * FROM collections WHERE collected_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'),
p AS (SELECT DISTINCT * FROM merchant_profiles),
win AS (
  SELECT e.financing_id,
         sum(coalesce(e.gmv_reported::DOUBLE, e.repayment_amount::DOUBLE / nullif(l.repayment_rate_pct::DOUBLE / 100, 0)))
           FILTER (WHERE e.collected_at <= l.created_at + INTERVAL 30 DAY) AS gmv_post_30d,
         sum(coalesce(e.gmv_reported::DOUBLE, e.repayment_amount::DOUBLE / nullif(l.repayment_rate_pct::DOUBLE / 100, 0)))
           FILTER (WHERE e.collected_at <= l.created_at + INTERVAL 90 DAY) AS gmv_post_90d
  FROM e JOIN loans l USING (financing_id) WHERE e.collected_at >= l.created_at
  GROUP BY e.financing_id
),
h AS (
  SELECT e.financing_id, avg(e.repayment_amount::DOUBLE / (l.total_repayment_amount / nullif(l.expected_weeks, 0))::DOUBLE * 100) AS attainment_pct,
         stddev_samp(e.repayment_amount::DOUBLE) / nullif(avg(e.repayment_amount::DOUBLE), 0) AS cv,
         max(weekofyear((e.collected_at AT TIME ZONE 'UTC')::DATE))
           FILTER (WHERE e.repayment_amount >= 0.9 * (l.total_repayment_amount / nullif(l.expected_weeks, 0))) AS last_healthy_week
  FROM e JOIN loans l USING (financing_id) GROUP BY e.financing_id
),
r AS (
  SELECT partner_id, rev_share_rate AS rate FROM partner_config
  QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY updated_at DESC NULLS LAST, rev_share_rate DESC) = 1
),
s AS (
  SELECT l.partner_id, l.financing_id, l.external_merchant_id AS merchant_id, p.name AS merchant_name, p.segment,
         l.disbursed_amount, p.gmv_avg_monthly, p.gmv_last_30d, win.gmv_post_30d, win.gmv_post_90d, h.attainment_pct,
         CASE WHEN h.cv < 0.2 THEN 'high' WHEN h.cv < 0.5 THEN 'medium' ELSE 'low' END AS consistency,
         h.last_healthy_week, round(l.disbursed_amount * r.rate, 2) AS partner_revenue,
         round((win.gmv_post_90d / nullif(p.gmv_last_30d::DOUBLE, 0) - 1) * 100, 1) AS uplift_30d_pct,
         round((win.gmv_post_90d / 3 / nullif(p.gmv_avg_monthly::DOUBLE, 0) - 1) * 100, 1) AS uplift_avg_pct
  FROM loans l JOIN p ON p.partner_id = l.partner_id AND p.external_merchant_id = l.external_merchant_id
  JOIN win USING (financing_id) JOIN h USING (financing_id) LEFT JOIN r ON r.partner_id = l.partner_id
)
SELECT *, row_number() OVER (PARTITION BY partner_id ORDER BY uplift_avg_pct DESC NULLS FIRST, financing_id) AS signal_rank FROM s
