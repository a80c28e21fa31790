-- with: billing_base
SELECT month_label, fd_count, total_amount, total_active_days, total_billing
FROM summary WHERE partner = (SELECT min(partner) FROM rate_cards)
