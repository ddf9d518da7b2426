-- Distinct repayment events with their delivery counts.
SELECT financing_id, collected_at, repayment_amount, remaining_balance, gmv_reported, received_at, count(*) AS copies
FROM collections GROUP BY ALL
