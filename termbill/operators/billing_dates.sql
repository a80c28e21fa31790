-- with: billing_base
SELECT transaction_id, CAST(created_at_ist AS DATE) AS start_date,
  CAST(maturity_at_ist AS DATE) AS end_date
FROM valid
