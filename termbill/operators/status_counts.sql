-- with: billing_base
SELECT fd_status, CAST(count(*) AS BIGINT) AS deposit_count
FROM valid WHERE fd_status IS NOT NULL GROUP BY fd_status
