-- with: billing_base
SELECT transaction_id, month_start FROM month_days
