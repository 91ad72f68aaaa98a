SELECT run_id, epoch_sec, epoch_sec - min(epoch_sec) OVER so_far AS offset_s,
    count(*) AS result_count, min(latency_ms) AS min_ms, avg(latency_ms) AS mean_ms,
    max(latency_ms) AS max_ms,
    sum(sum(latency_ms)) OVER so_far / sum(count(*)) OVER so_far AS running_mean_ms
FROM results
GROUP BY run_id, epoch_sec
WINDOW so_far AS (PARTITION BY run_id ORDER BY epoch_sec)
