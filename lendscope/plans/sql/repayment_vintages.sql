-- Repaid and expected share of each partner's monthly loans after every 30 days.
WITH ledger AS (
  SELECT * FROM daily_sales WHERE sale_date <= DATE '2024-06-30'
  QUALIFY row_number() OVER (PARTITION BY merchant_id, sale_date ORDER BY created_at ASC NULLS LAST, id) = 1
),
points AS (
  SELECT f.*, date_trunc('month', disbursement_date)::DATE AS vintage, n::INTEGER AS n
  FROM financings f CROSS JOIN range(1, 20) t(n)
  WHERE disbursement_date >= DATE '2023-04-01' AND last_day(disbursement_date) + (30 * n)::INTEGER <= DATE '2024-06-30'
),
paid AS (
  SELECT p.financing_id, p.n, least(coalesce(sum(l.repayment_amount), 0), any_value(total_repayment_amount)) AS repaid
  FROM points p LEFT JOIN ledger l ON l.financing_id = p.financing_id AND l.sale_date BETWEEN disbursement_date AND disbursement_date + 30 * n
  GROUP BY ALL
),
sums AS (
  SELECT partner_id, vintage, n, count(*) AS loans, sum(total_repayment_amount) AS total_due, sum(repaid) AS repaid,
         sum(total_repayment_amount::DOUBLE * CASE WHEN expected_days > 0 THEN least(1, 30.0 * n / expected_days) ELSE 1 END) AS expected
  FROM points JOIN paid USING (financing_id, n) GROUP BY ALL
)
SELECT partner_id, vintage, n, loans, total_due, repaid,
       CASE WHEN total_due > 0 THEN round(repaid * 100.0 / total_due, 1) ELSE 0 END AS repaid_pct,
       CASE WHEN total_due > 0 THEN round(expected * 100.0 / total_due::DOUBLE, 1) ELSE 0 END AS expected_pct
FROM sums
