-- with: billing_base
SELECT transaction_id, partner, billing_rate FROM rated
