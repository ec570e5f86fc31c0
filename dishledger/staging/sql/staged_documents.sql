-- uses: exported_documents, normalize_documents
SELECT collection, object_id, arg_max(normalized, seq) AS object_value,
       arg_min(update_ts, seq) AS update_ts, max(seq) AS source_seq
FROM exported_documents JOIN normalize_documents USING (collection, seq)
WHERE object_id IS NOT NULL AND update_ts IS NOT NULL
GROUP BY collection, object_id
