-- uses: menu_documents, dim_restaurants
WITH queued AS (
    SELECT seq, fetched_at, restaurant_id,
           if(restaurant_id IN (SELECT restaurant_id FROM dim_restaurants),
              NULL, 'unknown_restaurant') AS miss
    FROM menu_documents
    WHERE well_formed
)
SELECT *, min(seq) FILTER (miss IS NOT NULL) OVER (ORDER BY seq) AS blocked_by_seq FROM queued
