-- with: billing_base
SELECT * FROM (VALUES
  ('combined_summary', (SELECT count(DISTINCT month_label) FROM summary WHERE partner IN (SELECT partner FROM rate_cards))),
  ('all_partners_summary', (SELECT count(*) FROM summary)),
  ('grand_totals', (SELECT count(DISTINCT partner) FROM summary)),
  ('reconciliation', (SELECT count(DISTINCT partner) * count(DISTINCT month_label) FROM partner_statements)),
  ('rate_reference', (SELECT count(*) FROM rate_cards)),
  ('working_sheet', (SELECT count(*) FROM valid)),
  ('detail', (SELECT count(*) FROM detail))
) AS t(report, row_count)
