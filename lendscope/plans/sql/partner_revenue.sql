-- Disbursed amount times the partner's latest configured revenue share rate.
WITH r AS (
  SELECT partner_id, rev_share_rate AS rate FROM partner_config
  QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY updated_at DESC NULLS LAST, rev_share_rate DESC) = 1
)
SELECT w.financing_id, w.partner_id, r.rate, round(w.disbursed_amount * r.rate, 2) AS partner_revenue
FROM wh_financings w LEFT JOIN r USING (partner_id)
