-- Row counts, distinct keys and trailing-week first-arrival sales of the operational tables.
SELECT 'partners' AS table_name, count(*) AS row_count, count(DISTINCT partner_id) AS distinct_keys, NULL::DECIMAL(18,2) AS trailing_week_sales FROM partners
UNION ALL SELECT 'merchants', count(*), count(DISTINCT merchant_id), NULL FROM merchants
UNION ALL SELECT 'financings', count(*), count(DISTINCT financing_id), NULL FROM financings
UNION ALL SELECT 'credit_applications', count(*), count(DISTINCT application_id), NULL FROM credit_applications
UNION ALL SELECT 'daily_sales', count(*), count(DISTINCT (merchant_id, sale_date)),
  (SELECT coalesce(sum(gross_sales), 0) FROM (
     SELECT * FROM daily_sales WHERE sale_date BETWEEN DATE '2024-06-23' AND DATE '2024-06-30'
     QUALIFY row_number() OVER (PARTITION BY merchant_id, sale_date ORDER BY created_at ASC NULLS LAST, id) = 1))
  FROM daily_sales
