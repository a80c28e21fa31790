-- with: billing_base
SELECT month_start, CAST(last_day(month_start) AS DATE) AS month_end,
  CAST(month_start + INTERVAL 1 MONTH AS DATE) AS next_month_start
FROM (SELECT DISTINCT month_start FROM month_days)
