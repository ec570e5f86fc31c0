-- uses: decoded_events
SELECT event_id, event_ts, user_id, rank_id, rank_name, rank_award
FROM decoded_events
WHERE well_formed AND event_type = 'user_rank'
