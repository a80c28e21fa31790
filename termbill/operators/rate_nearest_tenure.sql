-- with: billing_base
SELECT t.transaction_id, t.partner, n.tier_months, n.tier_rate
FROM tenure t JOIN nearest n ON n.transaction_id IS NOT DISTINCT FROM t.transaction_id
