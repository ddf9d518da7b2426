-- Loans whose operational and warehouse records disagree or exist in one model only.
WITH j AS (
  SELECT coalesce(o.financing_id, w.financing_id) AS financing_id, o.status AS operational_status, w.status AS warehouse_status,
         o.financing_id IS NOT NULL AS in_op, w.financing_id IS NOT NULL AS in_wh,
         concat_ws(',',
           CASE WHEN NOT coalesce(o.status = w.status, false) THEN 'status' END,
           CASE WHEN NOT coalesce(o.loan_amount = w.disbursed_amount, false) THEN 'amount' END,
           CASE WHEN NOT coalesce(o.total_repayment_amount = w.total_repayment_amount, false) THEN 'total' END,
           CASE WHEN NOT coalesce(o.repayment_rate * 100 = w.repayment_rate_pct, false) THEN 'rate' END,
           CASE WHEN NOT coalesce(o.partner_id = w.partner_id, false) THEN 'partner' END,
           CASE WHEN NOT coalesce(o.merchant_id = w.external_merchant_id, false) THEN 'merchant' END) AS diffs
  FROM financings o FULL JOIN wh_financings w ON o.financing_id = w.financing_id
)
SELECT financing_id, operational_status, warehouse_status,
       CASE WHEN NOT in_wh THEN 'missing_in_warehouse' WHEN NOT in_op THEN 'missing_in_operational' ELSE diffs END AS issue
FROM j WHERE NOT in_wh OR NOT in_op OR diffs <> ''
