-- with: billing_base
SELECT partner, CAST(count(*) AS BIGINT) AS deposit_count
FROM valid WHERE partner IS NOT NULL GROUP BY partner
