-- Violations of the operational schema's declared rules.
SELECT 'merchants' AS table_name, 'duplicate_key' AS rule, (SELECT count(*) - count(DISTINCT merchant_id) FROM merchants) AS n
UNION ALL SELECT 'merchants', 'orphan_partner', (SELECT count(*) FROM merchants WHERE partner_id NOT IN (SELECT partner_id FROM partners))
UNION ALL SELECT 'financings', 'duplicate_key', (SELECT count(*) - count(DISTINCT financing_id) FROM financings)
UNION ALL SELECT 'financings', 'orphan_merchant', (SELECT count(*) FROM financings WHERE merchant_id NOT IN (SELECT merchant_id FROM merchants))
UNION ALL SELECT 'financings', 'orphan_partner', (SELECT count(*) FROM financings WHERE partner_id NOT IN (SELECT partner_id FROM partners))
UNION ALL SELECT 'daily_sales', 'duplicate_key', (SELECT count(*) - count(DISTINCT (merchant_id, sale_date)) FROM daily_sales)
UNION ALL SELECT 'daily_sales', 'orphan_financing', (SELECT count(*) FROM daily_sales WHERE financing_id NOT IN (SELECT financing_id FROM financings))
UNION ALL SELECT 'daily_sales', 'orphan_merchant', (SELECT count(*) FROM daily_sales WHERE merchant_id NOT IN (SELECT merchant_id FROM merchants))
UNION ALL SELECT 'daily_sales', 'null_created_at', (SELECT count(*) FROM daily_sales WHERE created_at IS NULL)
UNION ALL SELECT 'credit_applications', 'orphan_partner', (SELECT count(*) FROM credit_applications WHERE partner_id NOT IN (SELECT partner_id FROM partners))
UNION ALL SELECT 'credit_applications', 'null_merchant', (SELECT count(*) FROM credit_applications WHERE merchant_id IS NULL)
