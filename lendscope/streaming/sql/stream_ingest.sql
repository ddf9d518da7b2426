-- Final ledger of the streamed sales feed: the lowest id of each merchant-day.
SELECT merchant_id, sale_date, id, partner_id, financing_id, gross_sales, repayment_amount, has_direct_gross_sales
FROM daily_sales QUALIFY row_number() OVER (PARTITION BY merchant_id, sale_date ORDER BY id) = 1
