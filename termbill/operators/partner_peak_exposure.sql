-- with: billing_base
, daily AS (
  SELECT v.partner, CAST(d.day AS DATE) AS peak_date,
    CAST(coalesce(sum(v.amount), 0) AS DECIMAL(28,2)) AS peak_principal, count(DISTINCT v.transaction_id) AS fd_count
  FROM deposit_days d JOIN valid v ON v.transaction_id IS NOT DISTINCT FROM d.transaction_id
  WHERE v.partner IS NOT NULL
  GROUP BY 1, 2
)
SELECT partner, peak_date, peak_principal, fd_count
FROM daily
QUALIFY row_number() OVER (PARTITION BY partner ORDER BY peak_principal DESC, peak_date) = 1
