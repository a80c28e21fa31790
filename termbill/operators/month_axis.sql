-- with: billing_base
SELECT month_label, CAST(row_number() OVER (ORDER BY month_label) AS BIGINT) AS row_no
FROM (SELECT DISTINCT month_label FROM detail)
