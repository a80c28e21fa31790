SELECT p.partner, m.month
FROM (SELECT DISTINCT partner FROM partner_statements) p,
     (SELECT DISTINCT month_label AS month FROM partner_statements) m
