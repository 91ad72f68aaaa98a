SELECT (floor(time / 14400000)::BIGINT - back) * 14400000 AS window_start, user_id,
    avg(value) AS avg_value, count(*) AS event_count, max(time) AS max_ts,
    max([time, event_id])[2] AS last_event_id
FROM user_events, range(2) AS slides(back)
WHERE isfinite(value)
GROUP BY ALL
