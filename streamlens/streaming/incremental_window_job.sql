WITH means AS (
    SELECT * FROM keyed_window_job
), grid AS (
    SELECT geo,
        unnest(generate_series(min(window_end), (SELECT max(window_end) FROM means), 2000))
            AS window_end
    FROM means
    GROUP BY geo
), arrivals AS (
    SELECT (ingest_ts // 2000 + 1) * 2000 AS window_end, max(ingest_ts) AS latest
    FROM valid_events
    GROUP BY ALL
)
SELECT window_end, geo, avg_price, coalesce(event_count, 0) AS event_count,
    max(means.max_ts) OVER so_far AS max_ts,
    coalesce(latest, 0) AS ingest_ts,
    window_end + 250 - max(means.max_ts) OVER so_far AS latency_ms
FROM grid LEFT JOIN means USING (window_end, geo) LEFT JOIN arrivals USING (window_end)
WINDOW so_far AS (PARTITION BY geo ORDER BY window_end)
