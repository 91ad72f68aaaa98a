WITH buckets AS (
    SELECT engine, usecase, floor(latency_ms / 100)::BIGINT * 100 AS bucket_ms,
        count(*) AS result_count
    FROM results JOIN bench_runs USING (run_id)
    GROUP BY ALL
)
SELECT *, sum(result_count) OVER (workload ORDER BY bucket_ms) / sum(result_count) OVER workload
    AS cumulative_share
FROM buckets
WINDOW workload AS (PARTITION BY engine, usecase)
