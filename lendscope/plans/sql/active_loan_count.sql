-- ACTIVE loans per partner.
SELECT p.partner_id, count(f.financing_id) AS active_merchants
FROM partners p LEFT JOIN financings f ON f.partner_id = p.partner_id AND f.status = 'ACTIVE'
GROUP BY p.partner_id
