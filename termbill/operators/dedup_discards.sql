-- with: billing_base
,
copies AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.transaction_id, r.record_seq) AS copy_no
  FROM deposit_records r
)
SELECT r.record_seq, r.transaction_id, k.record_seq AS kept_record_seq,
  (r.transaction_id IS NOT DISTINCT FROM k.transaction_id
    AND r.record_seq IS NOT DISTINCT FROM k.record_seq
    AND r.customer_id IS NOT DISTINCT FROM k.customer_id
    AND r.partner IS NOT DISTINCT FROM k.partner
    AND r.fd_status IS NOT DISTINCT FROM k.fd_status
    AND r.interest_rate IS NOT DISTINCT FROM k.interest_rate
    AND r.investment_period IS NOT DISTINCT FROM k.investment_period
    AND r.created_at_ist IS NOT DISTINCT FROM k.created_at_ist
    AND r.maturity_at_ist IS NOT DISTINCT FROM k.maturity_at_ist
    AND r.updated_at_ist IS NOT DISTINCT FROM k.updated_at_ist
    AND r.amount IS NOT DISTINCT FROM k.amount
    AND r.maturity_amount IS NOT DISTINCT FROM k.maturity_amount
    AND r.interest_payout IS NOT DISTINCT FROM k.interest_payout
    AND r.channel IS NOT DISTINCT FROM k.channel
    AND r.remarks IS NOT DISTINCT FROM k.remarks
    AND r.exported_at IS NOT DISTINCT FROM k.exported_at) AS exact_copy
FROM copies r
JOIN kept k ON r.transaction_id IS NOT DISTINCT FROM k.transaction_id
WHERE NOT (r.record_seq = k.record_seq AND r.copy_no = 1)
