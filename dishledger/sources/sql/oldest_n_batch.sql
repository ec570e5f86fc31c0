-- uses: exported_documents
WITH changed AS (
    SELECT object_id, seq, update_ts
    FROM exported_documents
    WHERE collection = 'order_docs' AND object_id IS NOT NULL AND update_ts IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY object_id) AND update_ts > '2023-11-01'
)
SELECT (row_number() OVER (ORDER BY update_ts, object_id))::INTEGER AS batch_position, *
FROM changed
QUALIFY batch_position <= 10000
