WITH monitored AS (
    SELECT run_id, sum(cpu_mean) / 100 AS busy_workers
    FROM run_resource_use
    GROUP BY run_id
    HAVING min(sample_count) > 0
)
SELECT engine, usecase, count(*) AS run_count, sum(sent_total)::BIGINT AS event_count,
    sum(busy_workers * (end_ts - start_ts) / 1000) AS busy_s,
    busy_s * 1e6 / event_count AS busy_s_per_million
FROM bench_runs JOIN monitored USING (run_id) JOIN run_sustainability USING (run_id)
WHERE sent_total > 0
GROUP BY engine, usecase
