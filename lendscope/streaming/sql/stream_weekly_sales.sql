-- Final week-to-Sunday windows of the streamed sales feed per merchant and Sunday.
WITH c AS (SELECT * FROM daily_sales QUALIFY row_number() OVER (PARTITION BY merchant_id, sale_date ORDER BY id) = 1),
d AS (
  SELECT c.*, (c.sale_date + ((7 - dayofweek(c.sale_date)) % 7)::INTEGER)::DATE AS d1 FROM c
),
x AS (
  SELECT *, d1 AS report_date FROM d
  UNION ALL SELECT *, (d1 + 7)::DATE FROM d WHERE dayofweek(sale_date) = 0
)
SELECT merchant_id, report_date, min(partner_id) AS partner_id, sum(gross_sales) AS gross_sales, count(*) AS days,
       count(*) FILTER (WHERE gross_sales > 0) AS positive_days
FROM x GROUP BY merchant_id, report_date
