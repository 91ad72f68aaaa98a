-- Every pair of a left and a right event with equal geo, once per window that holds both.
WITH sided AS (
    SELECT *, port_index % 2 = 0 AS is_left
    FROM windowed_wire_events JOIN endpoints USING (endpoint_id)
)
SELECT window_start, geo, greatest(l.ts, r.ts) AS max_ts,
    if(l.ts >= r.ts, l.ingest_ts, r.ingest_ts) AS ingest_ts,
    window_start + 8250 - max_ts AS latency_ms
FROM sided AS l JOIN sided AS r USING (window_start, geo)
WHERE l.is_left AND NOT r.is_left
