-- Ledger days whose repayment is not gross sales times the loan rate (zero before disbursement).
WITH ledger AS (
  SELECT * FROM daily_sales
  QUALIFY row_number() OVER (PARTITION BY merchant_id, sale_date ORDER BY created_at ASC NULLS LAST, id) = 1
),
e AS (
  SELECT l.id, l.financing_id, l.sale_date, l.repayment_amount,
         CASE WHEN l.sale_date >= f.disbursement_date THEN round(l.gross_sales * f.repayment_rate, 2) ELSE 0 END AS expected
  FROM ledger l JOIN financings f USING (financing_id)
)
SELECT * FROM e WHERE abs(repayment_amount - expected) > 0.01
