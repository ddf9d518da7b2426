-- Every profiled merchant scored on eight ideal-customer floors.
WITH p AS (SELECT DISTINCT * FROM merchant_profiles)
SELECT partner_id, external_merchant_id AS merchant_id, score, score >= 7 AS is_lead FROM (
  SELECT *, (coalesce(months_on_platform >= 13, false)::INT + coalesce(gmv_avg_monthly >= 8000, false)::INT
           + coalesce(gmv_trend_coefficient >= 0.04, false)::INT + coalesce(refund_rate <= 0.03, false)::INT
           + coalesce(customer_rating >= 4.5, false)::INT + coalesce(avg_monthly_txn_count >= 240, false)::INT
           + coalesce(active_listings >= 18, false)::INT
           + coalesce(lower(trim(segment, E' \t\n\r\x0b\x0c')) IN ('restaurant', 'dark_kitchen'), false)::INT) AS score
  FROM p)
