-- Loans whose class differs from that of the weekly report before, each report date worked out on its own.
WITH dates AS (SELECT (DATE '2024-06-30' - (7 * j)::INTEGER)::DATE AS d FROM range(52) t(j)),
ledger AS (
  SELECT * FROM daily_sales WHERE sale_date <= DATE '2024-06-30'
  QUALIFY row_number() OVER (PARTITION BY merchant_id, sale_date ORDER BY created_at ASC NULLS LAST, id) = 1
),
loans AS (
  SELECT f.*, d FROM financings f JOIN dates ON disbursement_date BETWEEN DATE '2023-04-01' AND d
  WHERE merchant_id IN (SELECT merchant_id FROM merchants)
),
repaid AS (
  SELECT f.financing_id, f.d, coalesce(sum(l.repayment_amount), 0) AS repaid
  FROM loans f LEFT JOIN ledger l ON l.financing_id = f.financing_id AND l.sale_date <= f.d GROUP BY ALL
),
sold AS (
  SELECT f.financing_id, f.d, coalesce(sum(l.gross_sales), 0) AS sales_post
  FROM loans f LEFT JOIN ledger l ON l.merchant_id = f.merchant_id AND l.sale_date BETWEEN f.disbursement_date AND f.d GROUP BY ALL
),
paid AS (
  SELECT financing_id, min(d) AS paid_d, arg_min(repaid, d) AS paid_sum
  FROM repaid JOIN financings USING (financing_id) WHERE repaid >= total_repayment_amount GROUP BY financing_id
),
state AS (
  SELECT f.*, sales_post, CASE WHEN f.status = 'PAUSED' THEN 'PAUSED' WHEN paid_d <= f.d THEN 'PAID' ELSE 'ACTIVE' END AS now,
         CASE WHEN f.status = 'PAUSED' THEN amount_repaid WHEN paid_d <= f.d THEN paid_sum ELSE repaid END AS sum_now,
         CASE WHEN f.status <> 'PAUSED' AND paid_d <= f.d THEN paid_d ELSE f.d END - disbursement_date AS age
  FROM loans f JOIN repaid USING (financing_id, d) JOIN sold USING (financing_id, d) LEFT JOIN paid USING (financing_id)
),
figures AS (
  SELECT *, CASE WHEN age > 0 AND expected_days > 0 AND total_repayment_amount > 0
                 THEN round((sum_now::DOUBLE * expected_days) / (age * total_repayment_amount::DOUBLE), 2) ELSE 0 END AS pace,
         coalesce(nullif(gross_sales_pre_avg_monthly, 0), 1)::DOUBLE AS base
  FROM state
),
classes AS (
  SELECT *, round((sales_post::DOUBLE - base * 3) * 100 / (base * 3), 1) AS uplift,
         CASE WHEN pace < 0.8 OR now = 'PAUSED' THEN 'risk' WHEN pace >= 1.1 AND uplift >= 25 THEN 'top' ELSE 'neutral' END AS class
  FROM figures
)
SELECT b.financing_id, b.d AS report_date, b.partner_id, b.merchant_id, a.class AS from_class, b.class AS to_class,
       b.pace AS repayment_pace, b.uplift AS sales_uplift_pct
FROM classes a JOIN classes b ON a.financing_id = b.financing_id AND a.d + 7 = b.d AND a.class <> b.class
