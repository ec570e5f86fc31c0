SELECT DISTINCT id, event_ts, event_type, event_value
FROM bonus_outbox
WHERE id > (SELECT coalesce(max(id), -1) FROM bonus_outbox WHERE event_ts < '2024-03-01')
