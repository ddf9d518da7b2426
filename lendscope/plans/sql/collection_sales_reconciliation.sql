-- Repayments in the event stream against the first-arrival sales ledger, per loan and day.
WITH s AS (
  SELECT financing_id, (collected_at AT TIME ZONE 'UTC')::DATE AS day, sum(repayment_amount) AS r
  FROM (SELECT DISTINCT * FROM collections) GROUP BY ALL
),
l AS (
  SELECT financing_id, sale_date AS day, sum(repayment_amount) AS r FROM (
    SELECT * FROM daily_sales
    QUALIFY row_number() OVER (PARTITION BY merchant_id, sale_date ORDER BY created_at ASC NULLS LAST, id) = 1)
  GROUP BY ALL
)
SELECT coalesce(s.financing_id, l.financing_id) AS financing_id, coalesce(s.day, l.day) AS day,
       coalesce(s.r, 0) AS stream_repaid, coalesce(l.r, 0) AS ledger_repaid, coalesce(s.r, 0) - coalesce(l.r, 0) AS difference,
       CASE WHEN coalesce(s.r, 0) = coalesce(l.r, 0) THEN 'match' WHEN l.r IS NULL THEN 'stream_only'
            WHEN s.r IS NULL THEN 'ledger_only' ELSE 'mismatch' END AS status
FROM s FULL JOIN l ON s.financing_id = l.financing_id AND s.day = l.day
