-- uses: order_versions
SELECT order_key, order_status, order_ts, user_id, restaurant_id, restaurant_active_from
FROM order_versions
WHERE blocked_by_seq IS NULL
QUALIFY seq = max(seq) OVER (PARTITION BY order_key)
