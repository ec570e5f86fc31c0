SELECT id, order_user_id, fetched_at
FROM bonus_users
WHERE fetched_at = (SELECT max(fetched_at) FROM bonus_users)
