-- uses: order_queue, order_versions, events_bonus_transaction, payment_checks
-- The sales facts and their orders, from only the orders and events before 2024-03-10.
WITH early_orders AS (
    FROM order_versions AS o
    WHERE fetched_at < '2024-03-10' AND NOT EXISTS (
        FROM order_queue AS q
        WHERE q.fetched_at < '2024-03-10' AND miss IS NOT NULL AND q.seq <= o.seq
    )
    QUALIFY seq = max(seq) OVER (PARTITION BY order_key)
)
SELECT order_status, order_ts, restaurant_id, restaurant_active_from,
       quantity AS count, product_cost AS total_sum, bonus_payment, bonus_grant
FROM events_bonus_transaction AS l
JOIN payment_checks USING (event_id)
JOIN early_orders ON l.order_id = order_key
WHERE event_ts < '2024-03-10' AND NOT negative AND unknown_lines = 0
QUALIFY row_number() OVER (
    PARTITION BY order_key, product_id ORDER BY event_id DESC, position DESC
) = 1
