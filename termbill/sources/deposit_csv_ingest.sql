-- with: csv_base
SELECT file_name, line_no, transaction_id, partner, fd_status, interest_rate, investment_period, created_at_ist, maturity_at_ist, updated_at_ist, amount, maturity_amount, interest_payout
FROM typed WHERE reason IS NULL
