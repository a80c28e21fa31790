-- with: billing_base
SELECT partner, month_label, fd_count, total_amount, total_active_days, total_billing,
  CAST(row_number() OVER (ORDER BY partner, month_label) AS BIGINT) AS row_no
FROM summary
