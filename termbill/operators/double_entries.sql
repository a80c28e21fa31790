-- with: billing_base
, entries AS (
  SELECT * FROM (SELECT v.*, k.customer_id FROM valid v JOIN kept k USING (record_seq))
  WHERE transaction_id IS NOT NULL AND partner IS NOT NULL AND amount IS NOT NULL
),
fees AS (SELECT transaction_id, sum(fee_units) AS units FROM detail GROUP BY 1)
SELECT b.transaction_id, a.transaction_id AS original_id, b.customer_id, b.partner, b.amount, a.amount AS original_amount,
  CAST(floor(epoch_us(b.created_at_ist - a.created_at_ist) / 1000000) AS BIGINT) AS seconds_apart,
  CAST(CAST(f.units AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(28,4)) AS total_billing
FROM entries b
JOIN entries a ON a.customer_id = b.customer_id AND a.partner = b.partner
  AND (a.created_at_ist, a.record_seq) < (b.created_at_ist, b.record_seq)
  AND b.created_at_ist <= a.created_at_ist + INTERVAL 24 HOUR
  AND 100 * abs(b.amount - a.amount) <= abs(a.amount)
JOIN fees f ON f.transaction_id = b.transaction_id
QUALIFY row_number() OVER (PARTITION BY b.transaction_id ORDER BY a.created_at_ist DESC, a.record_seq DESC) = 1
