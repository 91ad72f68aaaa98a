WITH times AS (
    SELECT run_id, ingest_ts - max_ts AS queue, latency_ms - queue AS engine
    FROM results
    WHERE ingest_ts <> 0
)
SELECT run_id, count(*) AS result_count, avg(queue) AS queue_mean_ms,
    quantile_disc(queue, 0.50) AS queue_p50, quantile_disc(queue, 0.95) AS queue_p95,
    avg(engine) AS engine_mean_ms,
    quantile_disc(engine, 0.50) AS engine_p50, quantile_disc(engine, 0.95) AS engine_p95
FROM times
GROUP BY run_id
