-- Whether each merchant's sales were ever reported directly, and its sales dates.
SELECT m.merchant_id, coalesce(bool_or(s.has_direct_gross_sales), false) AS direct, count(DISTINCT s.sale_date) AS sales_rows
FROM merchants m LEFT JOIN daily_sales s USING (merchant_id) GROUP BY m.merchant_id
