SELECT id, name, bonus_percent, min_payment_threshold
FROM bonus_ranks
WHERE bonus_percent >= 0 AND min_payment_threshold >= 0
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY id)
