-- Sales rows failing a validation rule, with the first failed rule.
WITH r AS (
  SELECT s.*, f.merchant_id AS loan_merchant,
         row_number() OVER (PARTITION BY s.merchant_id, s.sale_date ORDER BY s.created_at ASC NULLS LAST, s.id) AS arrival
  FROM daily_sales s LEFT JOIN financings f USING (financing_id)
)
SELECT id, merchant_id, sale_date, reason FROM (
  SELECT *, CASE WHEN loan_merchant IS NULL THEN 'unknown_financing'
                 WHEN loan_merchant <> merchant_id THEN 'merchant_mismatch'
                 WHEN sale_date > DATE '2024-06-30' THEN 'future_date'
                 WHEN gross_sales < 0 OR repayment_amount < 0 THEN 'negative_amount'
                 WHEN repayment_amount > gross_sales THEN 'repayment_exceeds_sales'
                 WHEN arrival > 1 THEN 'replay' END AS reason
  FROM r) WHERE reason IS NOT NULL
