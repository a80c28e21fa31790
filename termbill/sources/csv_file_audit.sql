-- with: csv_base
, files AS (
  SELECT file_name, CAST(count(*) AS BIGINT) AS total_lines FROM deposit_csv_lines GROUP BY file_name
),
outcome AS (
  SELECT file_name, CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS ingested_lines,
    CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS quarantined_lines
  FROM typed GROUP BY file_name
),
header_names AS (
  SELECT h.file_name,
    array_to_string(list_sort(list_filter(['transaction_id', 'Partner', 'fd_status', 'interest_rate', 'investment_period', 'created_at_ist', 'maturity_at_ist', 'updated_at_ist', 'amount'], lambda c: NOT list_contains(h.names, c))), ',') AS missing_columns,
    array_to_string(list_sort(list_distinct(list_filter(h.names, lambda c: NOT list_contains(['transaction_id', 'Partner', 'fd_status', 'interest_rate', 'investment_period', 'created_at_ist', 'maturity_at_ist', 'updated_at_ist', 'amount', 'maturity_amount', 'interest_payout'], c)))), ',') AS ignored_columns
  FROM header_rows h
)
SELECT f.file_name, f.total_lines, coalesce(o.ingested_lines, 0) AS ingested_lines,
  coalesce(o.quarantined_lines, 0) AS quarantined_lines,
  coalesce(n.missing_columns, 'Partner,amount,created_at_ist,fd_status,interest_rate,investment_period,maturity_at_ist,transaction_id,updated_at_ist') AS missing_columns,
  coalesce(n.ignored_columns, '') AS ignored_columns
FROM files f LEFT JOIN outcome o ON o.file_name = f.file_name
LEFT JOIN header_names n ON n.file_name = f.file_name
