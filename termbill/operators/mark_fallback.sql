-- with: billing_base
SELECT transaction_id, used_fallback FROM valid
