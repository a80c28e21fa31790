-- with: billing_base
, names AS (
  SELECT partner, lower(trim(regexp_replace(partner,
    '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS plain
  FROM (SELECT partner FROM valid UNION SELECT partner FROM rate_cards)
),
alike AS (
  SELECT w.partner, min(c.partner) AS card_partner
  FROM names w JOIN names c ON c.plain = w.plain AND c.partner IN (SELECT partner FROM rate_cards)
  WHERE w.partner NOT IN (SELECT partner FROM rate_cards)
  GROUP BY w.partner
),
choices AS (
  SELECT t.transaction_id, a.partner, a.card_partner, c.annual_rate,
    row_number() OVER (
      PARTITION BY t.transaction_id
      ORDER BY c.tenure_months IS NOT NULL,
               CASE WHEN t.tenure_months > 0 THEN abs(c.tenure_months - t.tenure_months) ELSE 0 END,
               c.tenure_months) AS pick
  FROM tenure t JOIN alike a ON a.partner = t.partner JOIN rate_cards c ON c.partner = a.card_partner
),
missed AS (
  SELECT c.partner, c.card_partner, d.month_label, d.transaction_id,
    CAST(d.amount * 100 AS HUGEINT) * CAST(c.annual_rate * 1000000 AS HUGEINT) * CAST(d.active_days AS HUGEINT) AS scaled
  FROM choices c JOIN detail d ON d.transaction_id IS NOT DISTINCT FROM c.transaction_id
  WHERE c.pick = 1
),
missed_units AS (
  SELECT partner, card_partner, month_label, count(DISTINCT transaction_id) AS fd_count,
    CAST(coalesce(sum(sign(scaled) * (abs(scaled) // 3650000
      + CASE WHEN 2 * (abs(scaled) % 3650000) > 3650000 THEN 1
             WHEN 2 * (abs(scaled) % 3650000) = 3650000 AND (abs(scaled) // 3650000) % 2 = 1 THEN 1
             ELSE 0 END)), 0) AS HUGEINT) AS units
  FROM missed
  GROUP BY ALL
)
SELECT partner, month_label, card_partner, fd_count,
  CAST(CAST(sign(units) * (abs(units) // 100
    + CASE WHEN 2 * (abs(units) % 100) > 100 THEN 1
           WHEN 2 * (abs(units) % 100) = 100 AND (abs(units) // 100) % 2 = 1 THEN 1
           ELSE 0 END) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(28,2)) AS missed_billing
FROM missed_units
