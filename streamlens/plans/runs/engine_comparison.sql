WITH pooled AS (
    SELECT usecase, workers, offered_rate, engine, count(DISTINCT run_id) AS run_count,
        count(*) AS result_count, avg(latency_ms) AS mean_ms,
        quantile_disc(latency_ms, 0.50) AS p50, quantile_disc(latency_ms, 0.95) AS p95,
        quantile_disc(latency_ms, 0.99) AS p99
    FROM results JOIN bench_runs USING (run_id)
    WHERE end_ts IS NOT NULL
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY usecase, workers, offered_rate ORDER BY p95))::INTEGER AS place
FROM pooled
