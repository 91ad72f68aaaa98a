WITH seconds AS (
    SELECT run_id, epoch_sec, count(*) AS result_count, avg(latency_ms) AS mean_ms
    FROM results
    GROUP BY ALL
), known AS (
    SELECT run_id, seconds.epoch_sec, host, max(samples.epoch_sec) AS sampled_sec,
        arg_max(amount, samples.epoch_sec) AS amount
    FROM seconds JOIN current_samples AS samples USING (run_id)
    WHERE metric = 'queued' AND samples.epoch_sec <= seconds.epoch_sec
    GROUP BY ALL
)
SELECT run_id, epoch_sec, result_count, mean_ms, count(host) AS hosts,
    sum(amount)::BIGINT AS queued, epoch_sec - min(sampled_sec) AS staleness_s
FROM seconds LEFT JOIN known USING (run_id, epoch_sec)
GROUP BY run_id, epoch_sec, result_count, mean_ms
