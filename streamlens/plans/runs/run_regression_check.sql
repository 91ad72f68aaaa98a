WITH runs AS (
    SELECT run_id, list(latency_ms) AS latencies, quantile_disc(latency_ms, 0.5) AS median_ms
    FROM results
    GROUP BY run_id
), pairs AS (
    SELECT run_id, lag(run_id) OVER alike AS previous_run_id,
        median_ms, lag(median_ms) OVER alike AS previous_median_ms,
        latencies AS own, lag(latencies) OVER alike AS other
    FROM runs JOIN bench_runs USING (run_id)
    WHERE end_ts IS NOT NULL
    WINDOW alike AS (
        PARTITION BY engine, usecase, window_ms, slide_ms, workers, offered_rate
        ORDER BY start_ts, run_id
    )
)
SELECT * EXCLUDE (own, other),
    list_max([
        abs(len([x FOR x IN own IF x <= v]) / len(own)
            - len([x FOR x IN other IF x <= v]) / len(other))
        FOR v IN list_distinct(own || other)
    ]) AS distance
FROM pairs
WHERE previous_run_id IS NOT NULL
