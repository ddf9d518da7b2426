-- Recent live warehouse loans with the pre-credit GMV baselines of their application profile.
WITH p AS (SELECT DISTINCT * FROM merchant_profiles)
SELECT w.financing_id, w.partner_id, w.external_merchant_id AS merchant_id, p.gmv_last_30d, p.gmv_last_90d,
       p.gmv_last_180d, p.gmv_avg_monthly
FROM wh_financings w JOIN p ON p.partner_id = w.partner_id AND p.external_merchant_id = w.external_merchant_id
WHERE w.status IN ('ACTIVE','PAID') AND w.created_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND w.created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
