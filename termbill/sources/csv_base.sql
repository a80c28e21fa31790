-- Raw deposit CSV lines read independently for DuckDB, used as an oracle:
-- fields are cut with an RE2 pattern over the line prefixed by a comma, and
-- every column is bound through the position of its name in the file's
-- own header. Every oracle query appends one SELECT to this WITH list.
WITH
header_rows AS (
  SELECT file_name,
    list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS names
  FROM deposit_csv_lines WHERE line_no = 1
),
headers AS (
  SELECT file_name, names, length(names) AS width,
    coalesce(list_position(names, 'transaction_id'), 0) AS p_transaction_id,
    coalesce(list_position(names, 'Partner'), 0) AS p_partner,
    coalesce(list_position(names, 'fd_status'), 0) AS p_fd_status,
    coalesce(list_position(names, 'interest_rate'), 0) AS p_interest_rate,
    coalesce(list_position(names, 'investment_period'), 0) AS p_investment_period,
    coalesce(list_position(names, 'created_at_ist'), 0) AS p_created_at_ist,
    coalesce(list_position(names, 'maturity_at_ist'), 0) AS p_maturity_at_ist,
    coalesce(list_position(names, 'updated_at_ist'), 0) AS p_updated_at_ist,
    coalesce(list_position(names, 'amount'), 0) AS p_amount,
    coalesce(list_position(names, 'maturity_amount'), 0) AS p_maturity_amount,
    coalesce(list_position(names, 'interest_payout'), 0) AS p_interest_payout
  FROM header_rows
),
data_lines AS (
  SELECT l.file_name, l.line_no, l.line,
    list_transform(
      list_transform(regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                       THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END),
      lambda x: CASE WHEN x IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE x END) AS vals,
    h.* EXCLUDE (file_name)
  FROM deposit_csv_lines l LEFT JOIN headers h ON h.file_name = l.file_name
  WHERE l.line_no > 1 AND l.line <> ''
),
bound AS (
  SELECT file_name, line_no, line,
    CASE WHEN p_transaction_id > 0 THEN vals[p_transaction_id] END AS transaction_id,
    CASE WHEN p_partner > 0 THEN vals[p_partner] END AS partner,
    CASE WHEN p_fd_status > 0 THEN vals[p_fd_status] END AS fd_status,
    CASE WHEN p_interest_rate > 0 THEN vals[p_interest_rate] END AS interest_rate,
    CASE WHEN p_investment_period > 0 THEN vals[p_investment_period] END AS investment_period,
    CASE WHEN p_created_at_ist > 0 THEN vals[p_created_at_ist] END AS created_at_ist,
    CASE WHEN p_maturity_at_ist > 0 THEN vals[p_maturity_at_ist] END AS maturity_at_ist,
    CASE WHEN p_updated_at_ist > 0 THEN vals[p_updated_at_ist] END AS updated_at_ist,
    CASE WHEN p_amount > 0 THEN vals[p_amount] END AS amount,
    CASE WHEN p_maturity_amount > 0 THEN vals[p_maturity_amount] END AS maturity_amount,
    CASE WHEN p_interest_payout > 0 THEN vals[p_interest_payout] END AS interest_payout,
    (coalesce(p_transaction_id, 0) = 0 OR coalesce(p_partner, 0) = 0 OR coalesce(p_fd_status, 0) = 0 OR coalesce(p_interest_rate, 0) = 0 OR coalesce(p_investment_period, 0) = 0 OR coalesce(p_created_at_ist, 0) = 0 OR coalesce(p_maturity_at_ist, 0) = 0 OR coalesce(p_updated_at_ist, 0) = 0 OR coalesce(p_amount, 0) = 0) AS missing_column,
    coalesce(length(vals) > width, false) AS too_many_fields
  FROM data_lines
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(created_at_ist, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?)?$') THEN try_cast(replace(created_at_ist, 'T', ' ') AS TIMESTAMP) END AS created_ts,
    CASE WHEN regexp_matches(maturity_at_ist, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?)?$') THEN try_cast(replace(maturity_at_ist, 'T', ' ') AS TIMESTAMP) END AS maturity_ts,
    CASE WHEN regexp_matches(updated_at_ist, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?)?$') THEN try_cast(replace(updated_at_ist, 'T', ' ') AS TIMESTAMP) END AS updated_ts,
    CASE WHEN regexp_matches(interest_rate, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN try_cast(interest_rate AS DOUBLE) END AS interest_rate_num,
    CASE WHEN regexp_matches(investment_period, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN try_cast(investment_period AS DOUBLE) END AS investment_period_num,
    CASE WHEN regexp_matches(amount, '^[+-]?[0-9]+(\.[0-9]{1,2})?$') THEN try_cast(amount AS DECIMAL(18,2)) END AS amount_num,
    CASE WHEN regexp_matches(maturity_amount, '^[+-]?[0-9]+(\.[0-9]{1,2})?$') THEN try_cast(maturity_amount AS DECIMAL(18,2)) END AS maturity_amount_num
  FROM bound
),
checked AS (
  SELECT *,
    ((created_at_ist IS NOT NULL AND created_ts IS NULL)
      OR (maturity_at_ist IS NOT NULL AND maturity_ts IS NULL)
      OR (updated_at_ist IS NOT NULL AND updated_ts IS NULL)) AS bad_timestamp,
    ((interest_rate IS NOT NULL AND interest_rate_num IS NULL)
      OR (investment_period IS NOT NULL AND investment_period_num IS NULL)
      OR (amount IS NOT NULL AND amount_num IS NULL)
      OR (maturity_amount IS NOT NULL AND maturity_amount_num IS NULL)) AS bad_number
  FROM parsed
),
typed AS (
  SELECT file_name, line_no, line, transaction_id, partner, fd_status,
    interest_rate_num AS interest_rate, investment_period_num AS investment_period,
    created_ts AS created_at_ist, maturity_ts AS maturity_at_ist, updated_ts AS updated_at_ist,
    amount_num AS amount, maturity_amount_num AS maturity_amount, interest_payout,
    CASE WHEN missing_column THEN 'missing_column'
         WHEN too_many_fields THEN 'too_many_fields'
         WHEN bad_timestamp THEN 'bad_timestamp'
         WHEN bad_number THEN 'bad_number' END AS reason
  FROM checked
)
