WITH delays AS (
    SELECT host, ingest_ts - ts AS delay,
        greatest(0, -min(delay) OVER (PARTITION BY host)) AS ahead_ms
    FROM ad_events JOIN endpoints USING (endpoint_id)
    WHERE ts IS NOT NULL
)
SELECT host, count(*) AS event_count, count(*) FILTER (delay < 0) AS early_count, ahead_ms,
    avg(delay + ahead_ms) AS mean_ms,
    quantile_disc(delay + ahead_ms, 0.5) AS p50, quantile_disc(delay + ahead_ms, 0.95) AS p95
FROM delays
GROUP BY host, ahead_ms
