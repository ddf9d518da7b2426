-- Loans disbursed in the report week and revenue share totals, all statuses.
SELECT p.partner_id,
       count(*) FILTER (WHERE f.disbursement_date >= DATE '2024-06-23') AS new_loans,
       coalesce(sum(f.partner_revenue_share) FILTER (WHERE f.disbursement_date >= DATE '2024-06-23'), 0) AS new_revenue_share,
       coalesce(sum(f.partner_revenue_share), 0) AS total_revenue_share
FROM partners p LEFT JOIN financings f ON f.partner_id = p.partner_id AND f.disbursement_date <= DATE '2024-06-30'
GROUP BY p.partner_id
