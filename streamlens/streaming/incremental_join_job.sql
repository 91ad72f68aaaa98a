WITH sided AS (
    SELECT *, port_index % 2 = 0 AS is_left, (ingest_ts // 2000 + 1) * 2000 AS window_end
    FROM valid_events JOIN endpoints USING (endpoint_id)
)
SELECT r.window_end, geo, price, greatest(l.ts, r.ts) AS max_ts,
    r.window_end + 250 - max_ts AS latency_ms
FROM sided AS l JOIN sided AS r USING (geo, price)
WHERE l.is_left AND NOT r.is_left
    AND l.ingest_ts >= r.window_end - 8000 AND l.ingest_ts < r.window_end
