-- with: billing_base
, invoiced AS (
  SELECT d.partner, d.transaction_id, d.month_label, d.fee_units,
    greatest(d.month_label, strftime(k.exported_at, '%Y-%m')) AS invoice_month
  FROM detail d JOIN kept k ON k.transaction_id IS NOT DISTINCT FROM d.transaction_id
  WHERE d.partner IN (SELECT partner FROM rate_cards)
),
part_units AS (
  SELECT partner, invoice_month, month_label < invoice_month AS late,
    CAST(coalesce(sum(fee_units), 0) AS HUGEINT) AS units
  FROM invoiced
  GROUP BY ALL
),
parts AS (
  SELECT partner, invoice_month, late,
    CAST(sign(units) * (abs(units) // 100
      + CASE WHEN 2 * (abs(units) % 100) > 100 THEN 1
             WHEN 2 * (abs(units) % 100) = 100 AND (abs(units) // 100) % 2 = 1 THEN 1
             ELSE 0 END) AS DECIMAL(38,0)) * 0.01 AS fees
  FROM part_units
),
counts AS (
  SELECT partner, invoice_month, count(DISTINCT transaction_id) AS fd_count
  FROM invoiced
  GROUP BY ALL
)
SELECT partner, invoice_month, any_value(fd_count) AS fd_count,
  CAST(coalesce(sum(fees) FILTER (NOT late), 0) AS DECIMAL(28,2)) AS current_billing,
  CAST(coalesce(sum(fees) FILTER (late), 0) AS DECIMAL(28,2)) AS arrears_billing,
  CAST(sum(fees) AS DECIMAL(28,2)) AS invoice_total
FROM parts JOIN counts USING (partner, invoice_month)
GROUP BY partner, invoice_month
