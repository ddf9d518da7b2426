-- Dates of the last seven days with no sales row for each ACTIVE loan's merchant.
SELECT f.financing_id, f.merchant_id, d.missing_date
FROM financings f CROSS JOIN (SELECT unnest(generate_series(DATE '2024-06-24', DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS missing_date) d
WHERE f.status = 'ACTIVE'
  AND NOT EXISTS (SELECT 1 FROM daily_sales s WHERE s.merchant_id = f.merchant_id AND s.sale_date = d.missing_date)
