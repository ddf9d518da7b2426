-- Per loan with post-credit sales rows: first 31 dates, all dates, date count, direct flag.
WITH ledger AS (
  SELECT * FROM daily_sales WHERE sale_date <= DATE '2024-06-30'
  QUALIFY row_number() OVER (PARTITION BY merchant_id, sale_date ORDER BY created_at ASC NULLS LAST, id) = 1
)
SELECT f.financing_id, f.merchant_id,
       sum(CASE WHEN l.sale_date <= f.disbursement_date + 30 THEN l.gross_sales ELSE 0 END) AS sales_30d,
       sum(l.gross_sales) AS sales_post, count(DISTINCT l.sale_date) AS sale_days,
       bool_or(l.has_direct_gross_sales) AS any_direct
FROM financings f JOIN ledger l ON l.merchant_id = f.merchant_id AND l.sale_date >= f.disbursement_date
GROUP BY f.financing_id, f.merchant_id
