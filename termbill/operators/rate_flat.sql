-- with: billing_base
SELECT v.transaction_id, v.partner, f.flat_rate
FROM valid v LEFT JOIN flat_rates f ON f.partner = v.partner
