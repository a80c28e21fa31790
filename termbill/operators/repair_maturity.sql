-- with: billing_base
SELECT transaction_id, created_at_ist, maturity_at_ist, used_fallback FROM repaired
