-- Application log with this week's decisions appended under new increasing ids.
WITH a AS (
  SELECT * FROM applicants
  QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY submitted_at DESC, merchant_name) = 1
),
d AS (
  SELECT a.*, CASE WHEN NOT coalesce(months_on_platform >= 10 AND gross_sales_monthly >= 5000, false) THEN 'insufficient_sales_history'
                   WHEN NOT coalesce(refund_rate <= 0.05, false) THEN 'high_refund_rate'
                   WHEN NOT coalesce(zero_sales_days_last_90d <= 8, false) THEN 'irregular_sales_pattern' END AS denial_reason,
         coalesce(customer_rating < 4.0, true) AS low_rating
  FROM a WHERE merchant_id NOT IN (SELECT merchant_id FROM merchants)
)
SELECT application_id, partner_id, merchant_id, applied_at, status, denial_reason, false AS is_new FROM credit_applications
UNION ALL
SELECT (SELECT max(application_id) FROM credit_applications) + row_number() OVER (ORDER BY submitted_at, merchant_id),
       partner_id, merchant_id, (submitted_at AT TIME ZONE 'UTC')::DATE,
       CASE WHEN denial_reason IS NULL AND NOT low_rating THEN 'APPROVED' ELSE 'DENIED' END, denial_reason, true
FROM d
