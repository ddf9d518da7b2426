-- Merchant table after upserting the latest portfolio document record of each merchant.
WITH recs AS (
  SELECT i.import_id, i.partner_id, i.received_at, u.pos, u.rec FROM portfolio_imports i,
         LATERAL (SELECT unnest(i.merchants) AS rec, unnest(range(len(i.merchants))) AS pos) u
),
w AS (
  SELECT partner_id, rec.* FROM recs WHERE rec.merchant_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY rec.merchant_id ORDER BY received_at DESC, import_id DESC, pos) = 1
),
imp AS (
  SELECT merchant_id, partner_id, merchant_name, segment, country,
         (DATE '2024-06-30' - (30 * coalesce(months_on_platform, 12))::INTEGER)::DATE AS platform_join_date,
         coalesce(active_listings, 20) AS active_listings, coalesce(customer_rating, 4.5) AS customer_rating,
         coalesce(refund_rate, 0.02) AS refund_rate, coalesce(zero_sales_days_last_90d, 3) AS zero_sales_days_last_90d,
         coalesce(avg_monthly_txn_count, 280) AS avg_monthly_txn_count, coalesce(gross_sales_trend, 0.06) AS gross_sales_trend,
         true AS imported
  FROM w
)
SELECT * FROM imp
UNION ALL
SELECT merchant_id, partner_id, merchant_name, segment, country, platform_join_date, active_listings, customer_rating,
       refund_rate, zero_sales_days_last_90d, avg_monthly_txn_count, gross_sales_trend, false
FROM merchants WHERE merchant_id NOT IN (SELECT merchant_id FROM imp)
