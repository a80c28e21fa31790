-- with: billing_base
SELECT * FROM kept
