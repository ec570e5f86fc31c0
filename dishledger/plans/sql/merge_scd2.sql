-- uses: name_sightings
SELECT object_id AS courier_id, name AS courier_name, active_from,
       lead(active_from, 1, TIMESTAMP '2099-12-31')
           OVER (PARTITION BY object_id ORDER BY active_from) AS active_to
FROM name_sightings
WHERE feed = 'courier_pages'
