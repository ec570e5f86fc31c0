-- uses: list_records
SELECT object_id AS restaurant_id, sorted_json AS restaurant_json, fetched_at AS update_ts,
       seq AS source_seq, position AS source_position
FROM list_records
WHERE feed = 'restaurant_pages' AND object_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY seq DESC, position DESC) = 1
