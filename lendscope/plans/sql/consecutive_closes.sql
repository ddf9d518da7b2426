-- Loans after closes on 2024-06-30 and 2024-07-07, the second on what the first left.
WITH ledger AS (
  SELECT * FROM daily_sales
  QUALIFY row_number() OVER (PARTITION BY merchant_id, sale_date ORDER BY created_at ASC NULLS LAST, id) = 1
),
repaid AS (
  SELECT financing_id, coalesce(sum(repayment_amount) FILTER (WHERE sale_date <= DATE '2024-06-30'), 0) AS first_sum,
         coalesce(sum(repayment_amount) FILTER (WHERE sale_date <= DATE '2024-07-07'), 0) AS second_sum
  FROM ledger GROUP BY financing_id
),
old AS (
  SELECT f.*, coalesce(first_sum, 0) AS first_sum, coalesce(second_sum, 0) AS second_sum,
         CASE WHEN status <> 'ACTIVE' THEN 'stored' WHEN coalesce(first_sum, 0) >= total_repayment_amount THEN 'first' ELSE 'second' END AS last_rolled
  FROM financings f LEFT JOIN repaid USING (financing_id)
),
days AS (SELECT unnest([DATE '2024-06-30', DATE '2024-07-07']) AS d),
submitted AS (
  SELECT a.*, d FROM applicants a JOIN days ON submitted_at < (d + 1)::TIMESTAMP AT TIME ZONE 'UTC'
  WHERE merchant_id NOT IN (SELECT merchant_id FROM merchants)
  QUALIFY row_number() OVER (PARTITION BY merchant_id, d ORDER BY submitted_at DESC, merchant_name) = 1
),
a AS (SELECT * FROM submitted QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY d) = 1),
approved AS (
  SELECT *, round(gross_sales_monthly * loan_multiple::DECIMAL(24,6), 2) AS loan_amount FROM a
  WHERE months_on_platform >= 10 AND gross_sales_monthly >= 5000 AND refund_rate <= 0.05 AND customer_rating >= 4.0 AND zero_sales_days_last_90d <= 8
)
SELECT financing_id, merchant_id, partner_id, total_repayment_amount,
       CASE last_rolled WHEN 'stored' THEN amount_repaid WHEN 'first' THEN first_sum ELSE second_sum END AS amount_repaid,
       CASE last_rolled WHEN 'stored' THEN days_since_disbursement WHEN 'first' THEN DATE '2024-06-30' - disbursement_date
                        ELSE DATE '2024-07-07' - disbursement_date END AS days_since_disbursement,
       CASE WHEN last_rolled = 'stored' THEN status WHEN last_rolled = 'first' OR second_sum >= total_repayment_amount THEN 'PAID' ELSE 'ACTIVE' END AS status,
       NULL::DATE AS originated_on
FROM old
UNION ALL
SELECT 'FIN-' || merchant_id, merchant_id, partner_id, loan_amount + round(loan_amount * 0.17, 2), 0, DATE '2024-07-07' - d, 'ACTIVE', d
FROM approved
