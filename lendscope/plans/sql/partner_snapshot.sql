-- One KPI row per partner for the report date .
WITH week AS (
  SELECT * FROM daily_sales WHERE sale_date BETWEEN DATE '2024-06-23' AND DATE '2024-06-30'
  QUALIFY row_number() OVER (PARTITION BY merchant_id, sale_date ORDER BY created_at ASC NULLS LAST, id) = 1
),
live_week AS (
  SELECT w.* FROM week w WHERE w.financing_id IN (SELECT financing_id FROM financings WHERE status IN ('ACTIVE','PAID'))
),
loans AS (
  SELECT partner_id, sum(partner_revenue_share) FILTER (WHERE status IN ('ACTIVE','PAID')) AS revenue_share,
         count(*) FILTER (WHERE status = 'ACTIVE') AS active_merchants
  FROM financings GROUP BY partner_id
),
apps AS (
  SELECT partner_id, count(*) AS total, count(*) FILTER (WHERE status = 'APPROVED') AS approved,
         count(*) FILTER (WHERE status = 'DENIED') AS denied
  FROM credit_applications WHERE applied_at <= DATE '2024-06-30' GROUP BY partner_id
),
wk AS (
  SELECT partner_id, count(DISTINCT merchant_id) AS selling_merchants, sum(gross_sales) AS weekly_gross_sales
  FROM live_week GROUP BY partner_id
),
cons AS (
  SELECT partner_id, count(*) AS consistent FROM (
    SELECT partner_id, merchant_id FROM live_week WHERE gross_sales > 0
    GROUP BY partner_id, merchant_id HAVING count(DISTINCT sale_date) >= 7) GROUP BY partner_id
),
reasons AS (
  SELECT partner_id, list(denial_reason ORDER BY reason_rank) AS top_denial_reasons FROM (
    SELECT partner_id, denial_reason, row_number() OVER (PARTITION BY partner_id ORDER BY count(*) DESC, denial_reason) AS reason_rank
    FROM credit_applications WHERE status = 'DENIED' AND applied_at <= DATE '2024-06-30' AND denial_reason IS NOT NULL
    GROUP BY partner_id, denial_reason) WHERE reason_rank <= 4 GROUP BY partner_id
)
SELECT p.partner_id, p.partner_name, p.rev_share_rate, coalesce(l.revenue_share, 0) AS revenue_share,
       coalesce(a.total, 0) AS total_applications, coalesce(a.approved, 0) AS approved, coalesce(a.denied, 0) AS denied,
       CASE WHEN coalesce(a.total, 0) > 0 THEN round(a.approved * 100.0 / a.total, 1) ELSE 0 END AS approval_rate_pct,
       coalesce(l.active_merchants, 0) AS active_merchants, coalesce(w.selling_merchants, 0) AS selling_merchants,
       coalesce(w.weekly_gross_sales, 0) AS weekly_gross_sales,
       CASE WHEN coalesce(l.active_merchants, 0) > 0 THEN least(100, round(coalesce(c.consistent, 0) * 100.0 / l.active_merchants, 1)) ELSE 0 END AS weekly_consistency_pct,
       coalesce(r.top_denial_reasons, []::VARCHAR[]) AS top_denial_reasons
FROM partners p LEFT JOIN loans l USING (partner_id) LEFT JOIN apps a USING (partner_id)
LEFT JOIN wk w USING (partner_id) LEFT JOIN cons c USING (partner_id) LEFT JOIN reasons r USING (partner_id)
