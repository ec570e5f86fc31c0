-- uses: name_versions
SELECT object_id AS restaurant_id, name AS restaurant_name, * EXCLUDE (feed, object_id, name)
FROM name_versions
WHERE feed = 'restaurant_pages'
