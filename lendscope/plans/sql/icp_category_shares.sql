-- Segment and country mix of each ICP cohort.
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
flags AS (
  SELECT partner_id, bool_or(repayment_pace >= 1.1 AND status IN ('ACTIVE','PAID') AND sales_uplift_pct >= 25) AS has_top
  FROM portfolio GROUP BY partner_id
),
cands AS (
  SELECT p.* FROM portfolio p JOIN flags f USING (partner_id)
  WHERE (f.has_top AND p.repayment_pace >= 1.1 AND p.status IN ('ACTIVE','PAID') AND p.sales_uplift_pct >= 25)
     OR (NOT f.has_top AND p.status IN ('ACTIVE','PAID') AND p.repayment_pace >= 0.8 AND p.sales_uplift_pct >= 5)
),
cohort AS (
  SELECT * FROM cands QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY repayment_pace DESC, financing_id) <= 15
),
attrs AS (
  SELECT c.partner_id, 'segment' AS attribute, lower(trim(m.segment, E' \t\n\r\x0b\x0c')) AS value FROM cohort c JOIN merchants m USING (merchant_id)
  UNION ALL
  SELECT c.partner_id, 'country', lower(trim(m.country, E' \t\n\r\x0b\x0c')) FROM cohort c JOIN merchants m USING (merchant_id)
),
sizes AS (SELECT partner_id, count(*) AS size FROM cohort GROUP BY partner_id)
SELECT a.partner_id, a.attribute, a.value, count(*) AS n, round(count(*) / any_value(s.size), 3) AS share
FROM attrs a JOIN sizes s USING (partner_id) GROUP BY a.partner_id, a.attribute, a.value
