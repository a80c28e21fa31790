-- with: billing_base
SELECT transaction_id, month_start,
  CAST(year(month_start) AS INTEGER) AS year, CAST(month(month_start) AS INTEGER) AS month,
  strftime(month_start, '%Y-%m') AS month_label
FROM month_days
