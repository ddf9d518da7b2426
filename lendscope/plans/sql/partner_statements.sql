-- Monthly statements, each loan's balance worked out afresh at every month's end.
WITH ledger AS (
  SELECT * FROM daily_sales
  QUALIFY row_number() OVER (PARTITION BY merchant_id, sale_date ORDER BY created_at ASC NULLS LAST, id) = 1
),
months AS (SELECT unnest(generate_series(DATE '2023-04-01', DATE '2024-06-01', INTERVAL 1 MONTH))::DATE AS month),
loans AS (SELECT * FROM financings WHERE disbursement_date BETWEEN DATE '2023-04-01' AND DATE '2024-06-30'),
owed AS (
  SELECT l.partner_id, month, l.financing_id, greatest(0, any_value(total_repayment_amount) - coalesce(sum(s.repayment_amount), 0)) AS owes
  FROM months JOIN loans l ON disbursement_date <= last_day(month)
  LEFT JOIN ledger s ON s.financing_id = l.financing_id AND s.sale_date BETWEEN disbursement_date AND last_day(month)
  GROUP BY ALL
),
closing AS (SELECT partner_id, month, sum(owes) AS closing FROM owed GROUP BY ALL),
new AS (
  SELECT partner_id, date_trunc('month', disbursement_date)::DATE AS month, count(*) AS new_loans, sum(total_repayment_amount) AS new_due,
         sum(partner_revenue_share) AS share FROM loans GROUP BY ALL
),
j AS (
  SELECT p.partner_id, m.month, coalesce(closing, 0) AS closing, coalesce(new_loans, 0) AS new_loans, coalesce(new_due, 0) AS new_due, coalesce(share, 0) AS share,
         coalesce(lag(coalesce(closing, 0)) OVER (PARTITION BY p.partner_id ORDER BY m.month), 0) AS opening
  FROM partners p CROSS JOIN months m LEFT JOIN closing c ON c.partner_id = p.partner_id AND c.month = m.month
  LEFT JOIN new n ON n.partner_id = p.partner_id AND n.month = m.month
)
SELECT partner_id, month, opening AS opening_balance, new_loans, new_due, opening + new_due - closing AS repaid, closing AS closing_balance, share AS revenue_share
FROM j
