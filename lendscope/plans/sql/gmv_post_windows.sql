-- Effective GMV in the first 30 and 90 days after disbursement per warehouse loan.
WITH e AS (SELECT DISTINCT * FROM collections),
j AS (
  SELECT e.*, w.partner_id, w.created_at AS start_at,
         coalesce(e.gmv_reported::DOUBLE, e.repayment_amount::DOUBLE / nullif(w.repayment_rate_pct::DOUBLE / 100, 0)) AS eff
  FROM e JOIN wh_financings w USING (financing_id) WHERE e.collected_at >= w.created_at
)
SELECT financing_id, partner_id,
       sum(eff) FILTER (WHERE collected_at <= start_at + INTERVAL 30 DAY) AS gmv_30d,
       sum(eff) FILTER (WHERE collected_at <= start_at + INTERVAL 90 DAY) AS gmv_90d,
       count(DISTINCT (collected_at AT TIME ZONE 'UTC')::DATE) AS active_days,
       bool_or(gmv_reported IS NOT NULL) AS has_direct_gmv
FROM j GROUP BY financing_id, partner_id
