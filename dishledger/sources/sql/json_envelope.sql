-- uses: list_records
SELECT feed, seq, position, object_id, sorted_json AS object_value,
       len(json_keys(record))::INTEGER AS field_count
FROM list_records
WHERE object_id IS NOT NULL
