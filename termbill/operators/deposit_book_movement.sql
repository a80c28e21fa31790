-- with: billing_base
, moves AS (
  SELECT d.partner, d.month_label, coalesce(d.amount, 0) AS amount,
    strftime(v.created_at_ist, '%Y-%m') = d.month_label AS opens,
    strftime(v.maturity_at_ist, '%Y-%m') = d.month_label AS ends
  FROM detail d JOIN valid v ON v.transaction_id IS NOT DISTINCT FROM d.transaction_id
  WHERE d.partner IS NOT NULL
)
SELECT partner, month_label,
  CAST(sum(CASE WHEN opens THEN 0 ELSE amount END) AS DECIMAL(28,2)) AS opening_balance,
  CAST(sum(CASE WHEN opens THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS opened,
  CAST(sum(CASE WHEN ends THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS ended,
  CAST(sum(CASE WHEN ends THEN 0 ELSE amount END) AS DECIMAL(28,2)) AS closing_balance
FROM moves
GROUP BY partner, month_label
