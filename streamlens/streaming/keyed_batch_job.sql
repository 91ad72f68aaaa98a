WITH batched AS (SELECT *, ingest_ts // 2000 * 2000 AS batch_start FROM valid_events)
SELECT batch_start, geo, avg(price) AS avg_price, count(*) AS event_count, max(ts) AS max_ts,
    max([ts, ingest_ts])[2] AS ingest_ts, batch_start + 2250 - max(ts) AS latency_ms
FROM batched
GROUP BY batch_start, geo
