-- with: billing_base
, cells AS (
  SELECT s.partner, s.month_label AS month, m.total_billing - s.partner_billing AS billing_diff, m.fd_count - s.partner_fd_count AS fd_count_diff
  FROM partner_statements s JOIN summary m USING (partner, month_label)
  WHERE s.partner_billing <> 0 AND m.total_billing > s.partner_billing
),
grouped AS (
  SELECT c.partner, c.month, c.billing_diff, c.fd_count_diff, d.fd_status, t.tenure_months, k.channel,
    grouping(d.fd_status) AS no_status, grouping(t.tenure_months) AS no_tenure, grouping(k.channel) AS no_channel,
    count(DISTINCT d.transaction_id) AS fd_count, CAST(coalesce(sum(d.fee_units), 0) AS HUGEINT) AS units
  FROM cells c
  JOIN detail d ON d.partner = c.partner AND d.month_label = c.month
  JOIN tenure t ON t.transaction_id IS NOT DISTINCT FROM d.transaction_id
  JOIN kept k ON k.transaction_id IS NOT DISTINCT FROM d.transaction_id
  GROUP BY c.partner, c.month, c.billing_diff, c.fd_count_diff, CUBE (d.fd_status, t.tenure_months, k.channel)
),
rounded AS (
  SELECT *, concat_ws('+', CASE WHEN no_status = 0 THEN 'fd_status' END, CASE WHEN no_tenure = 0 THEN 'tenure_months' END,
      CASE WHEN no_channel = 0 THEN 'channel' END) AS grouped_by,
    CAST(CAST(sign(units) * (abs(units) // 100
      + CASE WHEN 2 * (abs(units) % 100) > 100 THEN 1
             WHEN 2 * (abs(units) % 100) = 100 AND (abs(units) // 100) % 2 = 1 THEN 1
             ELSE 0 END) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(28,2)) AS group_billing
  FROM grouped
  WHERE no_status + no_tenure + no_channel < 3
)
SELECT partner, month, grouped_by, fd_status, tenure_months, channel, fd_count, group_billing,
  CAST(billing_diff - group_billing AS DECIMAL(28,2)) AS remaining_gap, fd_count_diff - fd_count AS remaining_fd_gap,
  rank() OVER (PARTITION BY partner, month, grouped_by ORDER BY abs(billing_diff - group_billing)) AS gap_rank
FROM rounded
