-- Denied applications per partner and reason.
SELECT partner_id, denial_reason, count(*) AS n FROM credit_applications
WHERE status = 'DENIED' AND applied_at <= DATE '2024-06-30' AND denial_reason IS NOT NULL
GROUP BY partner_id, denial_reason
