-- Revenue share over live loans per partner.
SELECT p.partner_id, count(f.financing_id) AS live_loans, coalesce(sum(f.partner_revenue_share), 0) AS revenue_share
FROM partners p LEFT JOIN financings f ON f.partner_id = p.partner_id AND f.status IN ('ACTIVE','PAID')
GROUP BY p.partner_id
