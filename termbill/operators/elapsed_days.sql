-- with: billing_base
SELECT transaction_id,
  CAST((epoch_us(maturity_at_ist) - epoch_us(created_at_ist)) // 86400000000 AS BIGINT) AS days_diff
FROM valid
