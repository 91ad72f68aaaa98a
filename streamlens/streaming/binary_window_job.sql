WITH windowed AS (
    SELECT *, (ingest_ts // 2000 - back) * 2000 AS window_start
    FROM binary_records, range(4) AS slides(back)
    WHERE ts IS NOT NULL
)
SELECT window_start, geo_index, avg(price) AS avg_price, count(*) AS event_count, max(ts) AS max_ts,
    max([ts, ingest_ts])[2] AS ingest_ts, window_start + 8250 - max(ts) AS latency_ms
FROM windowed
GROUP BY window_start, geo_index
