-- with: billing_base
SELECT transaction_id, partner, fd_status, amount, billing_rate, investment_period,
  interest_rate, created_at_ist, maturity_at_ist, updated_at_ist, used_fallback,
  CAST((epoch_us(maturity_at_ist) - epoch_us(created_at_ist)) // 86400000000 AS BIGINT) AS days_diff
FROM rated
