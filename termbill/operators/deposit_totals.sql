-- with: billing_base
SELECT transaction_id, CAST(sum(active_days) AS BIGINT) AS total_active_days,
  CAST(CAST(coalesce(sum(fee_units), 0) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(28,4)) AS total_billing
FROM detail WHERE transaction_id IS NOT NULL GROUP BY transaction_id
