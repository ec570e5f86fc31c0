WITH arrivals AS (
    SELECT 'feed_deliveries' AS source, seq, fetched_at FROM feed_deliveries
    UNION ALL SELECT 'user_docs', seq, fetched_at FROM user_docs
    UNION ALL SELECT 'restaurant_docs', seq, fetched_at FROM restaurant_docs
    UNION ALL SELECT 'order_docs', seq, fetched_at FROM order_docs
    UNION ALL SELECT 'courier_pages', seq, fetched_at FROM courier_pages
    UNION ALL SELECT 'restaurant_pages', seq, fetched_at FROM restaurant_pages
    UNION ALL SELECT 'bonus_outbox', id, event_ts FROM bonus_outbox
)
SELECT DISTINCT source, fetched_at::DATE AS batch_date,
       count(*) OVER (PARTITION BY source, fetched_at::DATE) AS rows_read,
       max(seq) OVER so_far AS last_loaded_id,
       max(fetched_at) OVER so_far AS last_loaded_ts,
       count(*) OVER so_far AS last_loaded_offset
FROM arrivals
WINDOW so_far AS (PARTITION BY source ORDER BY fetched_at::DATE)
