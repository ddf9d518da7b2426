-- Partners whose configured revenue share rate is missing, repeated or different.
WITH c AS (
  SELECT partner_id, count(*) AS config_rows,
         arg_max(rev_share_rate, (coalesce(epoch_us(updated_at), -9223372036854775807), rev_share_rate)) AS latest_rate
  FROM partner_config GROUP BY partner_id
)
SELECT * FROM (
  SELECT p.partner_id, coalesce(c.config_rows, 0) AS config_rows, p.rev_share_rate AS partner_rate, c.latest_rate,
         CASE WHEN coalesce(c.config_rows, 0) = 0 THEN 'missing_config'
              WHEN NOT coalesce(c.latest_rate = p.rev_share_rate, false) THEN 'rate_mismatch'
              WHEN c.config_rows > 1 THEN 'several_configs' END AS issue
  FROM partners p LEFT JOIN c USING (partner_id)) WHERE issue IS NOT NULL
