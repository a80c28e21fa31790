-- with: csv_base, csv_deposits, billing_base
SELECT partner, month_label, fd_count, total_amount, total_active_days, total_billing
FROM summary
