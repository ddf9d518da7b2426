-- Share of active loans whose merchant sold seven days of the week.
WITH week AS (
  SELECT * FROM daily_sales WHERE sale_date BETWEEN DATE '2024-06-23' AND DATE '2024-06-30'
  QUALIFY row_number() OVER (PARTITION BY merchant_id, sale_date ORDER BY created_at ASC NULLS LAST, id) = 1
),
live_week AS (
  SELECT w.* FROM week w WHERE w.financing_id IN (SELECT financing_id FROM financings WHERE status IN ('ACTIVE','PAID'))
),
c AS (
  SELECT partner_id, count(*) AS consistent FROM (
    SELECT partner_id, merchant_id FROM live_week WHERE gross_sales > 0
    GROUP BY partner_id, merchant_id HAVING count(DISTINCT sale_date) >= 7) GROUP BY partner_id
),
a AS (SELECT partner_id, count(*) AS active FROM financings WHERE status = 'ACTIVE' GROUP BY partner_id)
SELECT p.partner_id, coalesce(c.consistent, 0) AS consistent_merchants, coalesce(a.active, 0) AS active_loans,
       CASE WHEN coalesce(a.active, 0) > 0 THEN least(100, round(coalesce(c.consistent, 0) * 100.0 / a.active, 1)) ELSE 0 END AS consistency_pct
FROM partners p LEFT JOIN c USING (partner_id) LEFT JOIN a USING (partner_id)
