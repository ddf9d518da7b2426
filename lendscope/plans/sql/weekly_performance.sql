-- Per merchant selling on a live loan this week: sales, days, uplift, pace, rank.
WITH ledger AS (
  SELECT * FROM daily_sales WHERE sale_date <= DATE '2024-06-30'
  QUALIFY row_number() OVER (PARTITION BY merchant_id, sale_date ORDER BY created_at ASC NULLS LAST, id) = 1
),
w AS (
  SELECT l.merchant_id, sum(l.gross_sales) AS week_gross_sales, count(DISTINCT l.sale_date) AS days_with_sales
  FROM ledger l JOIN merchants m USING (merchant_id)
  WHERE l.sale_date >= DATE '2024-06-23'
    AND l.financing_id IN (SELECT financing_id FROM financings WHERE status IN ('ACTIVE','PAID'))
  GROUP BY l.merchant_id
),
loan AS (
  SELECT * FROM financings WHERE status IN ('ACTIVE','PAID')
  QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY disbursement_date DESC, financing_id DESC) = 1
)
SELECT f.partner_id, w.merchant_id, m.merchant_name, f.financing_id, w.week_gross_sales, w.days_with_sales,
       w.days_with_sales >= 7 AS sold_every_day,
       round(f.gross_sales_pre_avg_monthly * 0.25, 2) AS weekly_baseline,
       CASE WHEN f.gross_sales_pre_avg_monthly > 0
            THEN round((w.week_gross_sales::DOUBLE - f.gross_sales_pre_avg_monthly::DOUBLE / 4) / (f.gross_sales_pre_avg_monthly::DOUBLE / 4) * 100, 1) ELSE 0 END AS weekly_uplift_pct,
       CASE WHEN f.days_since_disbursement > 0 AND f.expected_days > 0 AND f.total_repayment_amount > 0
            THEN round((f.amount_repaid::DOUBLE / f.days_since_disbursement) / (f.total_repayment_amount::DOUBLE / f.expected_days), 2) ELSE 0 END AS repayment_pace,
       row_number() OVER (PARTITION BY f.partner_id ORDER BY w.week_gross_sales DESC, w.merchant_id) AS week_rank
FROM w JOIN loan f USING (merchant_id) JOIN merchants m USING (merchant_id)
