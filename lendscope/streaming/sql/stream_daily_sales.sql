-- Merchant-days of gross sales from distinct repayment events of known loans.
WITH e AS (SELECT DISTINCT * FROM collections)
SELECT w.external_merchant_id AS merchant_id, (e.collected_at AT TIME ZONE 'UTC')::DATE AS sale_date, count(*) AS events,
       sum(e.repayment_amount) AS repaid,
       sum(coalesce(e.gmv_reported::DOUBLE, e.repayment_amount::DOUBLE / nullif(w.repayment_rate_pct::DOUBLE / 100, 0))) AS gross_sales,
       bool_or(e.gmv_reported IS NOT NULL) AS has_direct
FROM e JOIN wh_financings w USING (financing_id) GROUP BY ALL
