-- uses: order_queue, menu_queue
WITH queues AS (
    SELECT 'order_docs' AS source, seq, order_key AS object_id, miss, blocked_by_seq
    FROM order_queue
    UNION ALL SELECT 'restaurant_docs', seq, restaurant_id, miss, blocked_by_seq FROM menu_queue
)
SELECT source, seq, object_id, coalesce(miss, 'blocked') AS reason, blocked_by_seq
FROM queues
WHERE blocked_by_seq IS NOT NULL
