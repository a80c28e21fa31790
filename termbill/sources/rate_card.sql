SELECT partner, tenure_months, annual_rate, source FROM rate_cards
