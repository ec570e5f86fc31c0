-- Both paged lists. records is null for an unreadable page.
WITH responses AS (
    SELECT 'courier_pages' AS feed, * FROM courier_pages
    UNION ALL SELECT 'restaurant_pages', * FROM restaurant_pages
)
SELECT feed, seq, scan_id, fetched_at, page_offset,
       if(json_type(try_cast(body AS JSON)) = 'ARRAY',
          json_extract(try_cast(body AS JSON), '$[*]'), NULL) AS records
FROM responses
