-- Sales behind each distinct collection event: reported, else estimated from the percent rate.
WITH e AS (SELECT DISTINCT * FROM collections)
SELECT e.financing_id, e.collected_at, e.repayment_amount, e.gmv_reported, e.received_at,
       coalesce(e.gmv_reported::DOUBLE, e.repayment_amount::DOUBLE / nullif(w.repayment_rate_pct::DOUBLE / 100, 0)) AS effective_gmv,
       e.gmv_reported IS NULL AND coalesce(e.gmv_reported::DOUBLE, e.repayment_amount::DOUBLE / nullif(w.repayment_rate_pct::DOUBLE / 100, 0)) IS NOT NULL AS is_estimated
FROM e LEFT JOIN wh_financings w USING (financing_id)
