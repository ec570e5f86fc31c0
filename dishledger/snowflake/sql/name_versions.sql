-- uses: name_sightings
-- applies_from is the first load time that a version is current for.
WITH changes AS (
    FROM name_sightings
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY feed, object_id ORDER BY active_from)
)
SELECT *,
       lead(active_from, 1, TIMESTAMP '2099-12-31') OVER history AS active_to,
       lead(active_from) OVER history IS NULL AS is_open,
       if(row_number() OVER history = 1, TIMESTAMP '-infinity', active_from) AS applies_from
FROM changes
WINDOW history AS (PARTITION BY feed, object_id ORDER BY active_from)
