-- uses: list_pages, list_records
WITH followed AS (
    SELECT *, len(records) AS length, EXISTS (
               FROM list_pages AS n
               WHERE n.feed = p.feed AND n.scan_id = p.scan_id AND n.records IS NOT NULL
                 AND n.page_offset = p.page_offset + len(p.records)
           ) AS has_next,
           page_offset = min(page_offset) OVER (PARTITION BY feed, scan_id) AS at_start
    FROM list_pages AS p
)
SELECT feed, scan_id, count(*) AS page_count, count(*) - count(length) AS unreadable_pages,
       coalesce(sum(length), 0)::BIGINT AS record_count,
       (SELECT count(DISTINCT object_id) FROM list_records AS r
        WHERE r.feed = p.feed AND r.scan_id = p.scan_id) AS distinct_ids,
       min(page_offset) AS start_offset,
       coalesce(max(page_offset + length), min(page_offset)) AS next_offset,
       bool_or(at_start AND length IS NOT NULL)
           AND count(*) FILTER (length > 0 AND NOT has_next) = 0 AS complete
FROM followed AS p
GROUP BY feed, scan_id
