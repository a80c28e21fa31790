-- with: billing_base
SELECT transaction_id, month_start, active_days FROM month_days
