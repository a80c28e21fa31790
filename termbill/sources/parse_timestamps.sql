-- with: csv_base
SELECT file_name, line_no, created_ts AS created_at_ist, maturity_ts AS maturity_at_ist,
  updated_ts AS updated_at_ist, bad_timestamp
FROM checked WHERE NOT missing_column AND NOT too_many_fields
