-- Readable CSV deposits in the layout of the typed extract, numbered in
-- file order (file name, then line) so the first row of an id is the
-- earliest one. It continues the WITH list of csv_base.
WITH
deposit_records AS (
  SELECT transaction_id,
    CAST(row_number() OVER (ORDER BY file_name, line_no) AS BIGINT) AS record_seq,
    CAST(NULL AS BIGINT) AS customer_id, partner, fd_status, interest_rate, investment_period,
    created_at_ist, maturity_at_ist, updated_at_ist, amount, maturity_amount, interest_payout,
    CAST(NULL AS VARCHAR) AS channel, CAST(NULL AS VARCHAR) AS remarks,
    CAST(NULL AS TIMESTAMP) AS exported_at
  FROM typed WHERE reason IS NULL
)
