-- Deliveries, distinct events, amount and late arrivals per loan and UTC day.
WITH c AS (SELECT *, count(*) AS copies FROM collections GROUP BY ALL)
SELECT financing_id, (collected_at AT TIME ZONE 'UTC')::DATE AS day, sum(copies) AS events, count(*) AS distinct_events,
       sum(repayment_amount) AS collected, count(*) FILTER (WHERE received_at > collected_at + INTERVAL 24 HOUR) AS late_events
FROM c GROUP BY ALL
