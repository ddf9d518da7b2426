-- Funnel and consistency per partner on 52 weekly report dates, every date counted on its own.
WITH dates AS (SELECT (DATE '2024-06-30' - (7 * j)::INTEGER)::DATE AS d FROM range(52) t(j)),
ledger AS (
  SELECT * FROM daily_sales WHERE sale_date <= DATE '2024-06-30'
  QUALIFY row_number() OVER (PARTITION BY merchant_id, sale_date ORDER BY created_at ASC NULLS LAST, id) = 1
),
grid AS (SELECT partner_id, d FROM partners CROSS JOIN dates),
apps AS (
  SELECT g.partner_id, d, count(status) AS total, count(*) FILTER (WHERE status = 'APPROVED') AS approved, count(*) FILTER (WHERE status = 'DENIED') AS denied
  FROM grid g LEFT JOIN credit_applications a ON a.partner_id = g.partner_id AND applied_at <= d GROUP BY ALL
),
active AS (
  SELECT g.partner_id, d, count(financing_id) AS active_loans
  FROM grid g LEFT JOIN financings f ON f.partner_id = g.partner_id AND disbursement_date <= d
       AND (status = 'ACTIVE' OR (status = 'PAID' AND d < disbursement_date + days_since_disbursement)) GROUP BY ALL
),
steady AS (
  SELECT l.partner_id, d, merchant_id
  FROM ledger l JOIN (SELECT financing_id, disbursement_date FROM financings WHERE status IN ('ACTIVE', 'PAID')) f USING (financing_id)
  JOIN dates ON sale_date BETWEEN d - 7 AND d AND disbursement_date <= d
  WHERE gross_sales > 0 GROUP BY ALL HAVING count(DISTINCT sale_date) >= 7
),
counted AS (SELECT partner_id, d, count(*) AS n FROM steady GROUP BY ALL),
k AS (
  SELECT *, coalesce(n, 0) AS consistent, CASE WHEN total > 0 THEN round(approved * 100.0 / total, 1) ELSE 0 END AS rate,
         CASE WHEN active_loans > 0 THEN least(100, round(coalesce(n, 0) * 100.0 / active_loans, 1)) ELSE 0 END AS steadiness
  FROM apps JOIN active USING (partner_id, d) LEFT JOIN counted USING (partner_id, d)
)
SELECT partner_id, d AS report_date, total, approved, denied, total - lag(total) OVER w AS new_applications,
       rate AS approval_rate_pct, round(rate - lag(rate) OVER w, 1) AS approval_rate_change, active_loans,
       consistent AS consistent_merchants, steadiness AS consistency_pct, round(steadiness - lag(steadiness) OVER w, 1) AS consistency_change
FROM k WINDOW w AS (PARTITION BY partner_id ORDER BY d)
