-- Weekly partner sales KPIs for 52 report dates.
WITH dates AS (SELECT (DATE '2024-06-30' - (7 * j)::INTEGER)::DATE AS report_date FROM range(52) t(j)),
ledger AS (
  SELECT * FROM daily_sales WHERE sale_date <= DATE '2024-06-30'
  QUALIFY row_number() OVER (PARTITION BY merchant_id, sale_date ORDER BY created_at ASC NULLS LAST, id) = 1
),
pm AS (
  SELECT d.report_date, l.partner_id, l.merchant_id, sum(l.gross_sales) AS s,
         count(DISTINCT l.sale_date) FILTER (WHERE l.gross_sales > 0) AS pos
  FROM dates d JOIN ledger l ON l.sale_date BETWEEN d.report_date - 7 AND d.report_date
  GROUP BY 1, 2, 3
),
agg AS (
  SELECT partner_id, report_date, count(*) AS selling_merchants, sum(s) AS gross_sales,
         count(*) FILTER (WHERE pos >= 7) AS seven_day_sellers
  FROM pm GROUP BY 1, 2
)
SELECT p.partner_id, d.report_date, coalesce(a.selling_merchants, 0) AS selling_merchants,
       coalesce(a.gross_sales, 0) AS gross_sales, coalesce(a.seven_day_sellers, 0) AS seven_day_sellers
FROM partners p CROSS JOIN dates d LEFT JOIN agg a ON a.partner_id = p.partner_id AND a.report_date = d.report_date
