-- with: billing_base
SELECT partner, year, month, month_label, transaction_id, fd_status, amount,
  billing_rate, active_days, billing_amount
FROM detail
