-- with: billing_base
SELECT transaction_id, month_label, billing_amount FROM detail
