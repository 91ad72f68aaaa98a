SELECT window_start, count(*) AS pair_count,
    min(latency_ms) AS min_ms, avg(latency_ms) AS mean_ms, max(latency_ms) AS max_ms,
    quantile_disc(latency_ms, 0.50) AS p50, quantile_disc(latency_ms, 0.95) AS p95
FROM event_pairs
GROUP BY ALL
