-- uses: list_records
SELECT feed, object_id, name, fetched_at AS active_from
FROM list_records
WHERE object_id IS NOT NULL AND name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY feed, object_id, fetched_at ORDER BY seq DESC, position DESC
) = 1
