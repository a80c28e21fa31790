-- with: billing_base
SELECT t.transaction_id, t.partner, t.tenure_months, c.annual_rate AS tier_rate
FROM tenure t
LEFT JOIN rate_cards c ON c.partner = t.partner AND c.tenure_months = t.tenure_months
