-- with: billing_base
SELECT partner, month_label,
  CAST(CAST(units AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(28,4)) AS exact_billing, total_billing
FROM summary
