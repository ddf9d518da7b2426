-- Four most frequent denial reasons per partner.
SELECT * FROM (
  SELECT partner_id, row_number() OVER (PARTITION BY partner_id ORDER BY n DESC, denial_reason) AS reason_rank, denial_reason, n
  FROM (SELECT partner_id, denial_reason, count(*) AS n FROM credit_applications
        WHERE status = 'DENIED' AND applied_at <= DATE '2024-06-30' AND denial_reason IS NOT NULL
        GROUP BY partner_id, denial_reason)) WHERE reason_rank <= 4
