-- with: billing_base
SELECT transaction_id, investment_period, tenure_months FROM tenure
