-- uses: decoded_events
SELECT event_id, event_ts, user_id, balance
FROM decoded_events
WHERE well_formed AND event_type = 'user_balance'
