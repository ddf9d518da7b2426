-- Weekly roll-forward over 52 report dates with PAID carried forward.
WITH dates AS (SELECT (DATE '2024-06-30' - (7 * j)::INTEGER)::DATE AS report_date FROM range(52) t(j)),
ledger AS (
  SELECT * FROM daily_sales
  QUALIFY row_number() OVER (PARTITION BY merchant_id, sale_date ORDER BY created_at ASC NULLS LAST, id) = 1
),
g AS (
  SELECT f.financing_id, d.report_date, f.status AS stored_status, f.amount_repaid, f.total_repayment_amount, f.disbursement_date,
         (SELECT coalesce(sum(l.repayment_amount), 0) FROM ledger l WHERE l.financing_id = f.financing_id AND l.sale_date <= d.report_date) AS cum
  FROM financings f JOIN dates d ON f.disbursement_date <= d.report_date
),
s AS (
  SELECT *, max((cum >= total_repayment_amount)::INT) OVER (PARTITION BY financing_id ORDER BY report_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS reached
  FROM g
)
SELECT financing_id, report_date,
       CASE WHEN stored_status = 'PAUSED' THEN amount_repaid ELSE cum END AS repaid,
       CASE WHEN stored_status = 'PAUSED' THEN 'PAUSED' WHEN reached = 1 THEN 'PAID' ELSE 'ACTIVE' END AS status,
       (report_date - disbursement_date)::INT AS age_days
FROM s
