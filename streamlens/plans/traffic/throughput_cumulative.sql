WITH timed AS (
    SELECT *, floor(time / 1000)::BIGINT AS epoch_sec,
        epoch_sec - min(epoch_sec) OVER (PARTITION BY endpoint_id, stage) AS elapsed
    FROM staged_events
)
SELECT endpoint_id, stage, epoch_sec, max(seq) AS record_index,
    coalesce(max(seq) // nullif(elapsed, 0), 0) AS throughput
FROM timed LEFT JOIN endpoints USING (endpoint_id)
WHERE seq % if(log_interval >= 1, log_interval, 1000000) = 0
GROUP BY endpoint_id, stage, epoch_sec, elapsed
