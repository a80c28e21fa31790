-- with: billing_base
SELECT transaction_id,
  (maturity_at_ist IS NULL OR (created_at_ist IS NOT NULL AND maturity_at_ist < created_at_ist)) AS bad_maturity
FROM kept
