-- Sellers and gross sales on live loans in the report week.
WITH week AS (
  SELECT * FROM daily_sales WHERE sale_date BETWEEN DATE '2024-06-23' AND DATE '2024-06-30'
  QUALIFY row_number() OVER (PARTITION BY merchant_id, sale_date ORDER BY created_at ASC NULLS LAST, id) = 1
),
live_week AS (
  SELECT w.* FROM week w WHERE w.financing_id IN (SELECT financing_id FROM financings WHERE status IN ('ACTIVE','PAID'))
)
SELECT p.partner_id, count(DISTINCT w.merchant_id) AS selling_merchants, coalesce(sum(w.gross_sales), 0) AS weekly_gross_sales
FROM partners p LEFT JOIN live_week w ON w.partner_id = p.partner_id
GROUP BY p.partner_id
