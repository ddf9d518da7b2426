-- Best twenty profiled merchants per partner that never applied for or took credit.
WITH p AS (SELECT DISTINCT * FROM merchant_profiles),
c AS (
  SELECT *, (coalesce(months_on_platform >= 13, false)::INT + coalesce(gmv_avg_monthly >= 8000, false)::INT
           + coalesce(gmv_trend_coefficient >= 0.04, false)::INT + coalesce(refund_rate <= 0.03, false)::INT
           + coalesce(customer_rating >= 4.5, false)::INT + coalesce(avg_monthly_txn_count >= 240, false)::INT
           + coalesce(active_listings >= 18, false)::INT
           + coalesce(lower(trim(segment, E' \t\n\r\x0b\x0c')) IN ('restaurant', 'dark_kitchen'), false)::INT) AS score
  FROM p
  WHERE external_merchant_id NOT IN (SELECT merchant_id FROM credit_applications WHERE merchant_id IS NOT NULL)
    AND external_merchant_id NOT IN (SELECT merchant_id FROM financings)
)
SELECT * FROM (
  SELECT partner_id, row_number() OVER (PARTITION BY partner_id ORDER BY score DESC, gmv_avg_monthly DESC NULLS LAST, external_merchant_id) AS lead_rank,
         external_merchant_id AS merchant_id, score, gmv_avg_monthly
  FROM c) WHERE lead_rank <= 20
