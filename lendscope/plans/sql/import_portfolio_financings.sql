-- One loan per imported merchant with fixed terms and baselines.
WITH recs AS (
  SELECT i.import_id, i.partner_id, i.received_at, u.pos, u.rec FROM portfolio_imports i,
         LATERAL (SELECT unnest(i.merchants) AS rec, unnest(range(len(i.merchants))) AS pos) u
),
w AS (
  SELECT partner_id, rec.* FROM recs WHERE rec.merchant_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY rec.merchant_id ORDER BY received_at DESC, import_id DESC, pos) = 1
)
SELECT 'FIN-' || merchant_id AS financing_id, merchant_id, partner_id, round(loan_amount::DECIMAL(24,6), 2) AS loan_amount,
       round(round(loan_amount::DECIMAL(24,6), 2) * 0.17, 2) AS fixed_fee, 0.14::DECIMAL(9,6) AS repayment_rate,
       coalesce(financing_status, 'ACTIVE') AS status, try_cast(disbursement_date AS DATE) AS disbursement_date,
       round(coalesce(gross_sales_pre_avg_monthly, 8000)::DECIMAL(24,6), 2) AS gross_sales_pre_avg_monthly,
       round(coalesce(gross_sales_pre_avg_monthly, 8000)::DECIMAL(24,6) * 0.95, 2) AS gross_sales_pre_30d,
       round(coalesce(gross_sales_pre_avg_monthly, 8000)::DECIMAL(24,6) * 2.9, 2) AS gross_sales_pre_90d,
       round(coalesce(gross_sales_pre_avg_monthly, 8000)::DECIMAL(24,6) * 5.8, 2) AS gross_sales_pre_180d,
       coalesce(is_first_credit, true) AS is_first_credit
FROM w
