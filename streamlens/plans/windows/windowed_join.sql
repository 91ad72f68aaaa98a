WITH windowed AS (
    SELECT *, (floor(time / 14400000)::BIGINT - back) * 14400000 AS window_start
    FROM user_events, range(2) AS slides(back)
)
SELECT window_start, user_id, l.event_id AS view_id, r.event_id AS purchase_id,
    greatest(l.time, r.time) AS max_ts, if(l.time >= r.time, l.event_id, r.event_id) AS latest_id
FROM windowed AS l JOIN windowed AS r USING (window_start, user_id)
WHERE l.event_type = 'view' AND r.event_type = 'purchase'
