-- with: billing_base
, grid AS (
  SELECT p.partner, m.month
  FROM (SELECT DISTINCT partner FROM partner_statements) p,
       (SELECT DISTINCT month_label AS month FROM partner_statements) m
),
matched AS (
  SELECT g.partner, g.month,
    CAST(coalesce(s.partner_billing, 0) AS DECIMAL(18,2)) AS partner_billing,
    CAST(coalesce(s.partner_fd_count, 0) AS BIGINT) AS partner_fd_count,
    CAST(coalesce(o.total_billing, 0) AS DECIMAL(28,2)) AS our_billing,
    CAST(coalesce(o.fd_count, 0) AS BIGINT) AS our_fd_count
  FROM grid g
  LEFT JOIN partner_statements s ON s.partner = g.partner AND s.month_label = g.month
  LEFT JOIN summary o ON o.partner = g.partner AND o.month_label = g.month
),
variance AS (
  SELECT *,
    CAST(our_billing - partner_billing AS DECIMAL(28,2)) AS billing_diff,
    -- tenths of a percent, half to even, from whole cents
    CAST(our_billing * 100 AS HUGEINT) AS our_c, CAST(partner_billing * 100 AS HUGEINT) AS their_c
  FROM matched
),
pct AS (
  SELECT *,
    CASE WHEN their_c = 0 THEN 0 ELSE
      sign(1000 * (our_c - their_c)) * sign(their_c) * (
        abs(1000 * (our_c - their_c)) // abs(their_c)
        + CASE WHEN 2 * (abs(1000 * (our_c - their_c)) % abs(their_c)) > abs(their_c) THEN 1
               WHEN 2 * (abs(1000 * (our_c - their_c)) % abs(their_c)) = abs(their_c)
                    AND (abs(1000 * (our_c - their_c)) // abs(their_c)) % 2 = 1 THEN 1
               ELSE 0 END)
    END AS tenths
  FROM variance
)
SELECT partner, month, partner_billing, our_billing, billing_diff,
  CAST(CAST(tenths AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) AS billing_diff_pct,
  CAST(our_fd_count - partner_fd_count AS BIGINT) AS fd_count_diff
FROM pct
