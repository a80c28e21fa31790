-- with: billing_base
SELECT partner, month_label, fd_count, total_amount, total_active_days, total_billing
FROM summary WHERE partner IN (SELECT partner FROM rate_cards)
