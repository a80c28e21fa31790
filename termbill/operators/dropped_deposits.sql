-- with: billing_base
SELECT transaction_id, used_fallback,
  CASE WHEN created_at_ist IS NULL THEN 'no_start'
       WHEN maturity_at_ist IS NULL THEN 'no_end'
       ELSE 'inverted' END AS reason
FROM repaired
WHERE NOT (created_at_ist IS NOT NULL AND maturity_at_ist IS NOT NULL AND maturity_at_ist >= created_at_ist)
