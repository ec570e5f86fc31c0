-- uses: order_queue, user_documents, dim_restaurants
WITH ready AS (
    SELECT seq, order_key, fetched_at,
           if(miss IS NULL, greatest(fetched_at, user_at, restaurant_at), NULL) AS ready_at
    FROM order_queue
    LEFT JOIN (
        SELECT user_id, min(fetched_at) AS user_at FROM user_documents WHERE well_formed GROUP BY 1
    ) USING (user_id)
    LEFT JOIN (
        SELECT restaurant_id, min(active_from) AS restaurant_at FROM dim_restaurants GROUP BY 1
    ) USING (restaurant_id)
)
SELECT *, if(bool_or(ready_at IS NULL) OVER queue, NULL, max(ready_at) OVER queue) AS loaded_at
FROM ready
WINDOW queue AS (ORDER BY seq)
