WITH listed AS (
    SELECT delivery_id, order_id, courier_id, order_ts, delivery_ts, rate, order_sum, tip_sum
    FROM feed_deliveries
    WHERE delivery_id IS NOT NULL AND fetched_at::DATE <= '2024-03-15'
    QUALIFY seq = max(seq) OVER (PARTITION BY delivery_id)
        AND order_ts >= '2024-03-08' AND order_ts < '2024-03-15'
)
SELECT row_number() OVER (ORDER BY order_ts, delivery_id) - 1 AS feed_offset,
       feed_offset // 50 AS page_number, *
FROM listed
