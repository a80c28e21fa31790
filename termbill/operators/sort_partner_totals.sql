-- with: billing_base
, totals AS (
  SELECT partner, CAST(count(*) AS BIGINT) AS months_spanned,
    CAST(sum(total_billing) AS DECIMAL(28,2)) AS total_billing
  FROM summary GROUP BY partner
)
SELECT partner, months_spanned, total_billing,
  CAST(row_number() OVER (ORDER BY total_billing DESC, partner) AS BIGINT) AS row_no
FROM totals
