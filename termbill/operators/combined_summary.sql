-- with: billing_base
, wide AS (
  -- The matrix columns are the rated partners of the shipped rate card.
  SELECT month_label AS month,
  CAST(coalesce(sum(total_billing) FILTER (WHERE partner = 'Asterholt Finance Ltd'), 0) AS DECIMAL(28,2)) AS asterholt_finance_ltd,
  CAST(coalesce(sum(total_billing) FILTER (WHERE partner = 'Brisk Co-operative'), 0) AS DECIMAL(28,2)) AS brisk_co_operative,
  CAST(coalesce(sum(total_billing) FILTER (WHERE partner = 'Corvane Finance'), 0) AS DECIMAL(28,2)) AS corvane_finance,
  CAST(coalesce(sum(total_billing) FILTER (WHERE partner = 'Pellmar Finance'), 0) AS DECIMAL(28,2)) AS pellmar_finance,
  CAST(coalesce(sum(total_billing) FILTER (WHERE partner = 'Quillon Small Finance'), 0) AS DECIMAL(28,2)) AS quillon_small_finance,
  CAST(coalesce(sum(total_billing) FILTER (WHERE partner = 'Varnel Bank'), 0) AS DECIMAL(28,2)) AS varnel_bank,
  CAST(sum(total_billing) AS DECIMAL(28,2)) AS grand_total
  FROM summary WHERE partner IN (SELECT partner FROM rate_cards)
  GROUP BY month_label
)
SELECT * FROM wide
