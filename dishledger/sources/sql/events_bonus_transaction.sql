-- uses: decoded_events
SELECT event_id, (place - 1)::INTEGER AS position, event_ts, user_id, order_id, order_date, line.*
FROM decoded_events, unnest(lines) WITH ORDINALITY AS listed(line, place)
WHERE well_formed AND event_type = 'bonus_transaction'
