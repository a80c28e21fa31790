SELECT partner, bool_or(tenure_months IS NULL) AS has_flat,
  CAST(count(tenure_months) AS BIGINT) AS tier_count
FROM rate_cards GROUP BY partner
