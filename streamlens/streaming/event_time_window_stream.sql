WITH windowed AS (
    SELECT *, (floor(ts / 2000)::BIGINT - back) * 2000 AS window_start,
        ingest_ts < window_start + 18000 AS on_time
    FROM complete_events, range(4) AS slides(back)
)
SELECT window_start, geo, count(*) FILTER (on_time) AS event_count,
    avg(price) FILTER (on_time) AS avg_price, max(ts) FILTER (on_time) AS max_ts,
    count(*) FILTER (NOT on_time) AS late_count
FROM windowed
GROUP BY ALL
