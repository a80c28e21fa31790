-- with: billing_base
, held AS (
  SELECT DISTINCT k.customer_id, d.day
  FROM deposit_days d JOIN kept k ON k.transaction_id IS NOT DISTINCT FROM d.transaction_id
  WHERE k.customer_id IS NOT NULL
),
runs AS (
  SELECT customer_id, day, day - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY day) AS INTEGER) AS run
  FROM held
),
periods AS (
  SELECT customer_id, min(day) AS held_from, max(day) AS held_to, CAST(count(*) AS INTEGER) AS held_days
  FROM runs
  GROUP BY customer_id, run
)
SELECT p.customer_id, p.held_from, p.held_to, p.held_days, count(v.transaction_id) AS fd_count,
  CAST(coalesce(sum(v.amount), 0) AS DECIMAL(28,2)) AS total_amount
FROM periods p
JOIN kept k ON k.customer_id = p.customer_id
JOIN valid v ON v.transaction_id IS NOT DISTINCT FROM k.transaction_id
  AND CAST(v.created_at_ist AS DATE) BETWEEN p.held_from AND p.held_to
GROUP BY ALL
