-- uses: list_pages, list_records
SELECT feed, scan_id, seq, position, page_offset + position AS feed_offset, object_id, name
FROM list_records AS r
WHERE NOT EXISTS (
    SELECT 1 FROM list_pages AS p
    WHERE p.feed = r.feed AND p.scan_id = r.scan_id AND len(p.records) = 0 AND p.seq < r.seq
)
