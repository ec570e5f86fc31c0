SELECT id, order_user_id
FROM bonus_users
QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY id)
