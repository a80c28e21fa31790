SELECT DISTINCT partner, left(replace(partner, ' ', ''), 28) AS slug FROM rate_cards
