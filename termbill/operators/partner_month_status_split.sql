-- with: billing_base
, split_units AS (
  SELECT partner, month_label, fd_status,
    CAST(count(DISTINCT transaction_id) AS BIGINT) AS fd_count,
    CAST(sum(active_days) AS BIGINT) AS total_active_days,
    CAST(coalesce(sum(fee_units), 0) AS HUGEINT) AS units
  FROM detail
  WHERE partner IS NOT NULL
  GROUP BY partner, month_label, fd_status
)
SELECT partner, month_label, fd_status, fd_count, total_active_days,
  CAST(CAST(sign(units) * (abs(units) // 100
    + CASE WHEN 2 * (abs(units) % 100) > 100 THEN 1
           WHEN 2 * (abs(units) % 100) = 100 AND (abs(units) // 100) % 2 = 1 THEN 1
           ELSE 0 END) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(28,2)) AS total_billing
FROM split_units
