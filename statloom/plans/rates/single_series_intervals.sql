SELECT event_id, value, ts AS valid_from, lead(ts) OVER (ORDER BY ts, event_id, value NULLS FIRST) AS valid_to
FROM events
WHERE ts IS NOT NULL
