SELECT (ingest_ts // 2000 - back) * 2000 AS window_start, geo,
    avg(price) AS avg_price, count(*) AS event_count, max(ts) AS max_ts,
    max([ts, ingest_ts])[2] AS ingest_ts
FROM complete_events, range(150) AS slides(back)
GROUP BY ALL
