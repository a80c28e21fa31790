-- with: billing_base
, active AS (
  SELECT DISTINCT d.partner, d.month_start, k.customer_id
  FROM detail d JOIN kept k ON k.transaction_id IS NOT DISTINCT FROM d.transaction_id
  WHERE d.partner IS NOT NULL
),
months AS (SELECT DISTINCT partner, month_start FROM active)
SELECT m.partner, strftime(m.month_start, '%Y-%m') AS month_label,
  count(DISTINCT a.customer_id) FILTER (a.month_start = m.month_start) AS month_customers,
  count(DISTINCT a.customer_id) AS year_customers
FROM months m
JOIN active a ON a.partner = m.partner AND a.month_start BETWEEN m.month_start - INTERVAL 11 MONTH AND m.month_start
GROUP BY m.partner, m.month_start
