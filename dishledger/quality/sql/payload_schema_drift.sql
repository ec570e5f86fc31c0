-- uses: exported_documents, decoded_events
WITH payloads AS (
    SELECT collection AS payload, fetched_at AS ts, body FROM exported_documents
    UNION ALL SELECT 'event:' || event_type, event_ts, body FROM decoded_events
)
SELECT payload, key AS field,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS row_count, min(ts) AS first_seen, max(ts) AS last_seen
FROM payloads, json_each(body)
GROUP BY ALL
