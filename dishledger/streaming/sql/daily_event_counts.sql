-- uses: decoded_events
SELECT event_type, event_ts::DATE AS event_date, count(*) AS event_count,
       count(*) FILTER (NOT well_formed) AS quarantined, max(event_id) AS last_id
FROM decoded_events
GROUP BY ALL
