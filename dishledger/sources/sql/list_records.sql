-- uses: list_pages
-- sorted_json orders the top-level keys only, which is enough for flat records.
SELECT feed, seq, scan_id, fetched_at, page_offset, (place - 1)::INTEGER AS position, record,
       if(json_type(record, '/_id') = 'VARCHAR', record ->> '/_id', NULL) AS object_id,
       if(json_type(record, '/name') = 'VARCHAR', record ->> '/name', NULL) AS name,
       (SELECT '{' || string_agg(to_json(key) || ':' || coalesce(value, 'null'), ',' ORDER BY key)
                   || '}'
        FROM json_each(record)) AS sorted_json
FROM list_pages, unnest(records) WITH ORDINALITY AS listed(record, place)
