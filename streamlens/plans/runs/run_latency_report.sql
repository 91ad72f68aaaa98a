SELECT run_id, engine, usecase, count(latency_ms) AS result_count,
    min(latency_ms) AS min_ms, avg(latency_ms) AS mean_ms, max(latency_ms) AS max_ms,
    quantile_disc(latency_ms, 0.05) AS p05, quantile_disc(latency_ms, 0.25) AS p25,
    quantile_disc(latency_ms, 0.50) AS p50, quantile_disc(latency_ms, 0.75) AS p75,
    quantile_disc(latency_ms, 0.95) AS p95
FROM bench_runs LEFT JOIN results USING (run_id)
GROUP BY ALL
