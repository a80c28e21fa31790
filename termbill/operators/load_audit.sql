-- with: billing_base
SELECT
  (SELECT count(*) FROM deposit_records) AS raw_rows,
  (SELECT count(*) FROM kept) AS unique_deposits,
  (SELECT count(*) FROM deposit_records) - (SELECT count(*) FROM kept) AS duplicate_rows,
  (SELECT count(*) FROM repaired WHERE used_fallback) AS fallback_rows,
  (SELECT count(*) FROM valid) AS valid_deposits,
  (SELECT count(*) FROM kept) - (SELECT count(*) FROM valid) AS dropped_deposits,
  (SELECT count(*) FROM detail) AS line_items
