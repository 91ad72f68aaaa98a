-- Every pair of a left and a right event with equal geo, once per window that holds both.
SELECT window_start, greatest(l.ts, r.ts) AS max_ts,
    if(l.ts >= r.ts, l.ingest_ts, r.ingest_ts) AS ingest_ts,
    window_start + 8250 - max_ts AS latency_ms
FROM sided_events AS l JOIN sided_events AS r USING (window_start, geo)
WHERE l.is_left AND NOT r.is_left
