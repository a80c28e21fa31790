SELECT partner,
  CASE WHEN tenure_months IS NULL THEN 'All' ELSE CAST(tenure_months AS VARCHAR) || ' months' END AS tenure,
  CAST(annual_rate * 100 AS DECIMAL(9,4)) AS rate_pct, source
FROM rate_cards
