-- ACTIVE loans rolled forward to the report date from the first-arrival sales ledger.
WITH ledger AS (
  SELECT * FROM daily_sales WHERE sale_date <= DATE '2024-06-30'
  QUALIFY row_number() OVER (PARTITION BY merchant_id, sale_date ORDER BY created_at ASC NULLS LAST, id) = 1
),
r AS (SELECT financing_id, sum(repayment_amount) AS repaid FROM ledger GROUP BY financing_id),
n AS (
  SELECT f.financing_id, f.status AS old_status, f.amount_repaid AS old_repaid, f.days_since_disbursement AS old_age,
         CASE WHEN f.status = 'ACTIVE' THEN CASE WHEN coalesce(r.repaid, 0) >= f.total_repayment_amount THEN 'PAID' ELSE 'ACTIVE' END ELSE f.status END AS status,
         CASE WHEN f.status = 'ACTIVE' THEN coalesce(r.repaid, 0) ELSE f.amount_repaid END AS amount_repaid,
         CASE WHEN f.status = 'ACTIVE' THEN (DATE '2024-06-30' - f.disbursement_date)::INT ELSE f.days_since_disbursement END AS days_since_disbursement
  FROM financings f LEFT JOIN r USING (financing_id)
)
SELECT financing_id, status, amount_repaid, days_since_disbursement,
       status <> old_status OR amount_repaid <> old_repaid OR days_since_disbursement <> old_age AS changed
FROM n
