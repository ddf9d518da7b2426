-- Post-credit monthly sales of every loan against its pre-credit monthly baseline.
WITH ledger AS (
  SELECT * FROM daily_sales WHERE sale_date <= DATE '2024-06-30'
  QUALIFY row_number() OVER (PARTITION BY merchant_id, sale_date ORDER BY created_at ASC NULLS LAST, id) = 1
),
post AS (
  SELECT f.financing_id, sum(l.gross_sales) AS sales_post
  FROM financings f JOIN ledger l ON l.merchant_id = f.merchant_id AND l.sale_date >= f.disbursement_date
  GROUP BY f.financing_id
)
SELECT f.financing_id, coalesce(p.sales_post, 0) AS sales_post,
       round((coalesce(p.sales_post, 0)::DOUBLE / 3 - coalesce(nullif(f.gross_sales_pre_avg_monthly, 0), 1)::DOUBLE)
             / coalesce(nullif(f.gross_sales_pre_avg_monthly, 0), 1)::DOUBLE * 100, 1) AS sales_uplift_pct
FROM financings f LEFT JOIN post p USING (financing_id)
