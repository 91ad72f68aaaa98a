WITH used AS (
    SELECT run_id, start_ts, end_ts, unnest(list_distinct(worker_hosts)) AS host
    FROM bench_runs
    WHERE end_ts IS NOT NULL
)
SELECT run_id, used.host, count(us) AS sample_count, avg(us + sy) AS cpu_mean,
    max(us + sy) AS cpu_max, avg(wa) AS wait_mean, min(free) AS min_free_kb,
    sum(bo)::BIGINT AS blocks_out
FROM used LEFT JOIN host_samples AS samples
    ON samples.host = used.host AND sample_ts >= start_ts AND sample_ts < end_ts
GROUP BY ALL
