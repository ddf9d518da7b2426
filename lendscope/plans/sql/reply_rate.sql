-- Share of digests read and replied to per partner and report week.
WITH d AS (
  SELECT recipient, report_week, min(partner_id) FILTER (WHERE event = 'sent') AS partner_id,
         bool_or(event = 'read') AS is_read, bool_or(event = 'reply') AS replied
  FROM deliveries GROUP BY recipient, report_week HAVING count(*) FILTER (WHERE event = 'sent') > 0
)
SELECT partner_id, report_week, count(*) AS digests,
       round(count(*) FILTER (WHERE is_read) * 100.0 / count(*), 1) AS read_pct,
       round(count(*) FILTER (WHERE replied) * 100.0 / count(*), 1) AS reply_pct
FROM d GROUP BY partner_id, report_week
