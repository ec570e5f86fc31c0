-- uses: exported_documents
SELECT collection, object_id, seq, update_ts, doc
FROM exported_documents
WHERE fetched_at <= '2024-04-01' AND object_id IS NOT NULL AND update_ts IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY collection, object_id)
    AND update_ts > TIMESTAMP '2024-04-01' - INTERVAL 8 DAYS
