-- uses: order_documents, dim_restaurants, dim_users
WITH queued AS (
    SELECT seq, fetched_at, order_key, order_status, order_ts, user_id, restaurant_id,
           CASE WHEN restaurant_id NOT IN (SELECT restaurant_id FROM dim_restaurants)
                    THEN 'unknown_restaurant'
                WHEN user_id NOT IN (SELECT user_id FROM dim_users) THEN 'unknown_user'
           END AS miss
    FROM order_documents
    WHERE well_formed AND year(order_ts) BETWEEN 2020 AND 2499
)
SELECT *, min(seq) FILTER (miss IS NOT NULL) OVER (ORDER BY seq) AS blocked_by_seq FROM queued
