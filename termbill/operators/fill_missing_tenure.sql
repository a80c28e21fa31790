SELECT record_seq, transaction_id,
  CASE WHEN investment_period IS NULL OR isnan(investment_period) THEN 0.0
       ELSE investment_period END AS investment_period
FROM deposit_records
