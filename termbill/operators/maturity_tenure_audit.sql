-- with: billing_base
, expected AS (
  SELECT transaction_id, partner, tenure_months, used_fallback, amount, billing_rate,
    CAST(created_at_ist AS DATE) AS start_date, CAST(maturity_at_ist AS DATE) AS end_date,
    CAST(CAST(created_at_ist AS DATE) + to_months(tenure_months) AS DATE) AS expected_end_date
  FROM rated
  WHERE transaction_id IS NOT NULL AND tenure_months > 0 AND year(created_at_ist) * 12 + tenure_months < 119000
),
off AS (
  SELECT *, CAST(end_date - expected_end_date AS INTEGER) AS days_off FROM expected WHERE abs(end_date - expected_end_date) > 31
),
off_days AS (
  SELECT transaction_id, amount, billing_rate, date_trunc('month', day) AS month_start, count(*) AS days
  FROM (SELECT transaction_id, amount, billing_rate, unnest(generate_series(start_date, expected_end_date, INTERVAL 1 DAY)) AS day FROM off)
  GROUP BY ALL
),
scaled AS (
  SELECT transaction_id, CAST(amount * 100 AS HUGEINT) * CAST(billing_rate * 1000000 AS HUGEINT) * days AS scaled FROM off_days
),
expected_fees AS (
  SELECT transaction_id,
    sum(sign(scaled) * (abs(scaled) // 3650000
      + CASE WHEN 2 * (abs(scaled) % 3650000) > 3650000 THEN 1
             WHEN 2 * (abs(scaled) % 3650000) = 3650000 AND (abs(scaled) // 3650000) % 2 = 1 THEN 1
             ELSE 0 END)) AS units
  FROM scaled GROUP BY 1
),
fees AS (SELECT transaction_id, sum(fee_units) AS units FROM detail GROUP BY 1),
both_fees AS (
  SELECT o.*, CAST(coalesce(f.units, 0) AS DECIMAL(38,0)) * 0.0001 AS total, CAST(coalesce(e.units, 0) AS DECIMAL(38,0)) * 0.0001 AS wanted
  FROM off o JOIN fees f USING (transaction_id) JOIN expected_fees e USING (transaction_id)
)
SELECT transaction_id, partner, tenure_months, end_date, expected_end_date, days_off, used_fallback,
  CAST(total AS DECIMAL(28,4)) AS total_billing, CAST(wanted AS DECIMAL(28,4)) AS expected_billing,
  CAST(total - wanted AS DECIMAL(28,4)) AS billing_excess
FROM both_fees
