-- uses: name_versions
SELECT object_id AS courier_id, name AS courier_name, * EXCLUDE (feed, object_id, name)
FROM name_versions
WHERE feed = 'courier_pages'
