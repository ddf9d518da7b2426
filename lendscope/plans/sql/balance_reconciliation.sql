-- Stored repaid amounts against ledger repayments and the latest reported remaining balance.
WITH ledger AS (
  SELECT * FROM daily_sales WHERE sale_date <= DATE '2024-06-30'
  QUALIFY row_number() OVER (PARTITION BY merchant_id, sale_date ORDER BY created_at ASC NULLS LAST, id) = 1
),
l AS (SELECT financing_id, sum(repayment_amount) AS ledger_repaid FROM ledger GROUP BY financing_id),
c AS (
  SELECT financing_id, remaining_balance AS reported_balance FROM collections
  WHERE collected_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY financing_id ORDER BY collected_at DESC, remaining_balance ASC) = 1
)
SELECT f.financing_id, f.amount_repaid, coalesce(l.ledger_repaid, 0) AS ledger_repaid,
       f.amount_repaid - coalesce(l.ledger_repaid, 0) AS stored_gap, c.reported_balance,
       f.total_repayment_amount - c.reported_balance AS implied_repaid
FROM financings f LEFT JOIN l USING (financing_id) LEFT JOIN c USING (financing_id)
