-- Latest status of each digest delivery from the messaging event log.
SELECT recipient, report_week, min(partner_id) FILTER (WHERE event = 'sent') AS partner_id,
       count(DISTINCT chunk_seq) FILTER (WHERE event = 'sent') AS chunks,
       CASE WHEN bool_or(event = 'failed') THEN 'failed' WHEN bool_or(event = 'read') THEN 'read'
            WHEN bool_or(event = 'delivered') THEN 'delivered' ELSE 'sent' END AS status,
       min(event_at) FILTER (WHERE event = 'read') AS first_read_at, count(*) FILTER (WHERE event = 'reply') AS replies
FROM deliveries GROUP BY recipient, report_week HAVING count(*) FILTER (WHERE event = 'sent') > 0
