SELECT window_start, window_start + 8000 AS window_end, geo,
    avg(price) AS avg_price, count(*) AS event_count, max(ts) AS max_ts,
    max([ts, ingest_ts])[2] AS ingest_ts, window_start + 8250 - max(ts) AS latency_ms
FROM windowed_wire_events
GROUP BY window_start, geo
