WITH halves AS (
    SELECT run_id, epoch_sec, latency_ms,
        2 * epoch_sec >= min(epoch_sec) OVER run + max(epoch_sec) OVER run AS is_late,
        quantile_disc(latency_ms, 0.5) OVER (PARTITION BY run_id, epoch_sec) AS own_median
    FROM results
    WINDOW run AS (PARTITION BY run_id)
), steady AS (
    SELECT run_id, quantile_disc(latency_ms, 0.5) AS steady_ms
    FROM halves
    WHERE is_late
    GROUP BY ALL
), cutoffs AS (
    SELECT run_id, steady_ms, min(epoch_sec) AS cutoff_sec
    FROM halves JOIN steady USING (run_id)
    WHERE own_median <= steady_ms
    GROUP BY ALL
)
SELECT run_id, steady_ms, cutoff_sec,
    count(*) FILTER (epoch_sec < cutoff_sec) AS warmup_results,
    count(*) FILTER (epoch_sec >= cutoff_sec) AS kept_results,
    avg(latency_ms) FILTER (epoch_sec >= cutoff_sec) AS kept_mean_ms
FROM halves JOIN cutoffs USING (run_id)
GROUP BY ALL
