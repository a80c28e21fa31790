-- Shared steps of the billing job written independently for DuckDB, used as
-- an oracle: first rows are found by the lowest position per id, days are
-- counted one calendar day at a time, and fees are computed in whole
-- integers (cents x millionths x days) with explicit half-to-even rounding.
-- Every oracle query appends one SELECT to this WITH list.
WITH
first_position AS (
  SELECT transaction_id, min(record_seq) AS record_seq
  FROM deposit_records
  GROUP BY transaction_id
),
kept AS (
  SELECT DISTINCT r.*
  FROM deposit_records r
  JOIN first_position f
    ON r.transaction_id IS NOT DISTINCT FROM f.transaction_id AND r.record_seq = f.record_seq
),
repaired AS (
  SELECT
    transaction_id, record_seq, partner, fd_status, interest_rate,
    CASE WHEN investment_period IS NULL OR isnan(investment_period) THEN 0.0
         ELSE investment_period END AS investment_period,
    created_at_ist,
    CASE WHEN maturity_at_ist IS NULL THEN updated_at_ist
         WHEN created_at_ist IS NOT NULL AND maturity_at_ist < created_at_ist THEN updated_at_ist
         ELSE maturity_at_ist END AS maturity_at_ist,
    updated_at_ist, amount,
    (maturity_at_ist IS NULL
      OR (created_at_ist IS NOT NULL AND maturity_at_ist < created_at_ist)) AS used_fallback
  FROM kept
),
valid AS (
  SELECT * FROM repaired
  WHERE created_at_ist IS NOT NULL AND maturity_at_ist IS NOT NULL
    AND maturity_at_ist >= created_at_ist
),
tenure AS (
  SELECT transaction_id, partner, investment_period,
    CAST(CASE WHEN investment_period - floor(investment_period) = 0.5
              THEN CASE WHEN CAST(floor(investment_period) AS BIGINT) % 2 = 0
                        THEN floor(investment_period) ELSE floor(investment_period) + 1 END
              ELSE round(investment_period) END AS INTEGER) AS tenure_months
  FROM valid
),
flat_rates AS (
  SELECT partner, annual_rate AS flat_rate FROM rate_cards WHERE tenure_months IS NULL
),
tier_choice AS (
  SELECT t.transaction_id, c.tenure_months AS tier_months, c.annual_rate AS tier_rate,
    row_number() OVER (
      PARTITION BY t.transaction_id
      ORDER BY CASE WHEN t.tenure_months > 0 THEN abs(c.tenure_months - t.tenure_months) ELSE 0 END,
               c.tenure_months) AS pick
  FROM tenure t JOIN rate_cards c ON c.partner = t.partner AND c.tenure_months IS NOT NULL
),
nearest AS (
  SELECT transaction_id, tier_months, tier_rate FROM tier_choice WHERE pick = 1
),
rated AS (
  SELECT v.*, t.tenure_months,
    CAST(coalesce(f.flat_rate, n.tier_rate, 0) AS DECIMAL(7,6)) AS billing_rate
  FROM valid v
  JOIN tenure t ON t.transaction_id IS NOT DISTINCT FROM v.transaction_id
  LEFT JOIN flat_rates f ON f.partner = v.partner
  LEFT JOIN nearest n ON n.transaction_id IS NOT DISTINCT FROM v.transaction_id
),
deposit_days AS (
  SELECT r.transaction_id, CAST(d.day AS DATE) AS day
  FROM rated r,
       LATERAL (SELECT unnest(generate_series(CAST(r.created_at_ist AS DATE),
                                              CAST(r.maturity_at_ist AS DATE),
                                              INTERVAL 1 DAY)) AS day) d
),
month_days AS (
  SELECT transaction_id, CAST(date_trunc('month', day) AS DATE) AS month_start,
         CAST(count(*) AS INTEGER) AS active_days
  FROM deposit_days
  GROUP BY 1, 2
),
line_units AS (
  SELECT r.partner, r.transaction_id, r.fd_status, r.amount, r.billing_rate,
    m.month_start, m.active_days,
    CAST(r.amount * 100 AS HUGEINT) * CAST(r.billing_rate * 1000000 AS HUGEINT)
      * CAST(m.active_days AS HUGEINT) AS scaled
  FROM rated r
  JOIN month_days m ON m.transaction_id IS NOT DISTINCT FROM r.transaction_id
),
lines AS (
  SELECT partner,
    CAST(year(month_start) AS INTEGER) AS year,
    CAST(month(month_start) AS INTEGER) AS month,
    strftime(month_start, '%Y-%m') AS month_label,
    month_start, transaction_id, fd_status, amount, billing_rate, active_days,
    -- fee in units of 0.0001: scaled / 3650000, half to even
    sign(scaled) * (abs(scaled) // 3650000
      + CASE WHEN 2 * (abs(scaled) % 3650000) > 3650000 THEN 1
             WHEN 2 * (abs(scaled) % 3650000) = 3650000 AND (abs(scaled) // 3650000) % 2 = 1 THEN 1
             ELSE 0 END) AS fee_units
  FROM line_units
),
detail AS (
  SELECT partner, year, month, month_label, month_start, transaction_id, fd_status, amount,
    billing_rate, active_days,
    CAST(CAST(fee_units AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) AS billing_amount,
    fee_units
  FROM lines
),
summary_units AS (
  SELECT partner, month_label,
    CAST(count(DISTINCT transaction_id) AS BIGINT) AS fd_count,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount,
    CAST(sum(active_days) AS BIGINT) AS total_active_days,
    CAST(coalesce(sum(fee_units), 0) AS HUGEINT) AS units
  FROM detail
  WHERE partner IS NOT NULL
  GROUP BY partner, month_label
),
summary AS (
  SELECT partner, month_label, fd_count, total_amount, total_active_days,
    CAST(CAST(sign(units) * (abs(units) // 100
      + CASE WHEN 2 * (abs(units) % 100) > 100 THEN 1
             WHEN 2 * (abs(units) % 100) = 100 AND (abs(units) // 100) % 2 = 1 THEN 1
             ELSE 0 END) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(28,2)) AS total_billing,
    units
  FROM summary_units
)
