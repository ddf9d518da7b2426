-- All-time application funnel per partner up to the report date.
SELECT p.partner_id, count(a.application_id) AS total,
       count(*) FILTER (WHERE a.status = 'APPROVED') AS approved,
       count(*) FILTER (WHERE a.status = 'DENIED') AS denied,
       CASE WHEN count(a.application_id) > 0
            THEN round(count(*) FILTER (WHERE a.status = 'APPROVED') * 100.0 / count(a.application_id), 1) ELSE 0 END AS approval_rate_pct
FROM partners p LEFT JOIN credit_applications a ON a.partner_id = p.partner_id AND a.applied_at <= DATE '2024-06-30'
GROUP BY p.partner_id
