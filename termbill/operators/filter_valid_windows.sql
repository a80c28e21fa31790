-- with: billing_base
SELECT transaction_id, partner, fd_status, interest_rate, investment_period,
  created_at_ist, maturity_at_ist, updated_at_ist, amount, used_fallback
FROM valid
