-- Attainment of the weekly instalment, consistency band and last healthy ISO week per warehouse loan.
WITH e AS (SELECT DISTINCT * FROM collections),
j AS (
  SELECT e.*, w.total_repayment_amount / nullif(w.expected_weeks, 0) AS inst
  FROM e JOIN wh_financings w USING (financing_id)
),
a AS (
  SELECT financing_id, count(*) AS events, avg(repayment_amount::DOUBLE / inst::DOUBLE * 100) AS attainment_pct,
         stddev_samp(repayment_amount::DOUBLE) / nullif(avg(repayment_amount::DOUBLE), 0) AS cv,
         max(weekofyear((collected_at AT TIME ZONE 'UTC')::DATE)) FILTER (WHERE repayment_amount >= 0.9 * inst) AS last_healthy_week,
         max((collected_at AT TIME ZONE 'UTC')::DATE) FILTER (WHERE repayment_amount >= 0.9 * inst) AS last_healthy_date
  FROM j GROUP BY financing_id
)
SELECT financing_id, events, attainment_pct,
       CASE WHEN cv < 0.2 THEN 'high' WHEN cv < 0.5 THEN 'medium' ELSE 'low' END AS consistency,
       last_healthy_week, last_healthy_date
FROM a
