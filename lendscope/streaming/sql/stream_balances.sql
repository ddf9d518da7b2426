-- Final balances of the streamed sales feed: repaid total, status and payoff date per loan.
WITH c AS (SELECT * FROM daily_sales QUALIFY row_number() OVER (PARTITION BY merchant_id, sale_date ORDER BY id) = 1),
r AS (
  SELECT c.financing_id, c.sale_date, c.repayment_amount, f.total_repayment_amount, f.status AS stored,
         sum(c.repayment_amount) OVER (PARTITION BY c.financing_id ORDER BY c.sale_date, c.id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM c JOIN financings f USING (financing_id)
),
a AS (
  SELECT financing_id, any_value(total_repayment_amount) AS total, any_value(stored) AS stored, sum(repayment_amount) AS repaid,
         min(sale_date) FILTER (WHERE run >= total_repayment_amount) AS paid_on
  FROM r GROUP BY financing_id
)
SELECT financing_id, repaid,
       CASE WHEN stored = 'PAUSED' THEN 'PAUSED' WHEN stored IN ('ACTIVE','PAID') AND repaid >= total THEN 'PAID' ELSE stored END AS status,
       paid_on
FROM a
