-- Every top loan, ten neutral and five risk loans per partner.
WITH ledger AS (
  SELECT * FROM daily_sales WHERE sale_date <= DATE '2024-06-30'
  QUALIFY row_number() OVER (PARTITION BY merchant_id, sale_date ORDER BY created_at ASC NULLS LAST, id) = 1
),
post AS (
  SELECT f.financing_id,
         sum(CASE WHEN l.sale_date <= f.disbursement_date + 30 THEN l.gross_sales ELSE 0 END) AS sales_30d,
         sum(l.gross_sales) AS sales_post, count(*) AS sale_days, bool_or(l.has_direct_gross_sales) AS any_direct
  FROM financings f JOIN ledger l ON l.merchant_id = f.merchant_id AND l.sale_date >= f.disbursement_date
  GROUP BY f.financing_id
),
portfolio AS (
  SELECT f.financing_id, f.partner_id, f.merchant_id, m.merchant_name, m.segment, f.status, f.disbursement_date,
         f.loan_amount, f.total_repayment_amount, f.amount_repaid, f.gross_sales_pre_avg_monthly,
         coalesce(p.sales_30d, 0) AS sales_30d_post, coalesce(p.sales_post, 0) AS sales_post,
         coalesce(p.sale_days, 0) AS post_sale_days, coalesce(p.any_direct, false) AS any_direct,
         CASE WHEN f.days_since_disbursement > 0 AND f.expected_days > 0 AND f.total_repayment_amount > 0
              THEN round((f.amount_repaid::DOUBLE / f.days_since_disbursement) / (f.total_repayment_amount::DOUBLE / f.expected_days), 2)
              ELSE 0 END AS repayment_pace,
         round((coalesce(p.sales_post, 0)::DOUBLE / 3 - coalesce(nullif(f.gross_sales_pre_avg_monthly, 0), 1)::DOUBLE)
               / coalesce(nullif(f.gross_sales_pre_avg_monthly, 0), 1)::DOUBLE * 100, 1) AS sales_uplift_pct,
         f.is_first_credit, f.total_prior_credits, m.country, m.platform_join_date
  FROM financings f JOIN merchants m ON m.merchant_id = f.merchant_id
  LEFT JOIN post p ON p.financing_id = f.financing_id
),
top AS (
  SELECT * FROM portfolio WHERE repayment_pace >= 1.1 AND status IN ('ACTIVE','PAID') AND sales_uplift_pct >= 25
),
c AS (
  SELECT *, CASE WHEN repayment_pace < 0.8 OR status = 'PAUSED' THEN 'risk'
                 WHEN repayment_pace >= 1.1 AND status IN ('ACTIVE','PAID') AND sales_uplift_pct >= 25 THEN 'top'
                 ELSE 'neutral' END AS class
  FROM portfolio
),
r AS (
  SELECT partner_id, class,
         row_number() OVER (PARTITION BY partner_id, class
                            ORDER BY CASE WHEN class = 'risk' THEN repayment_pace ELSE -repayment_pace END, financing_id) AS list_rank,
         financing_id, merchant_id, repayment_pace, sales_uplift_pct
  FROM c
)
SELECT * FROM r WHERE class = 'top' OR (class = 'neutral' AND list_rank <= 10) OR (class = 'risk' AND list_rank <= 5)
