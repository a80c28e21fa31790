-- with: billing_base
SELECT partner, CAST(count(*) AS BIGINT) AS months_spanned,
  CAST(sum(total_billing) AS DECIMAL(28,2)) AS total_billing
FROM summary GROUP BY partner
