-- uses: list_records
SELECT object_id AS courier_id, sorted_json AS courier_json, fetched_at AS update_ts,
       seq AS source_seq, position AS source_position
FROM list_records
WHERE feed = 'courier_pages' AND object_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY seq DESC, position DESC) = 1
