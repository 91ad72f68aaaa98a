SELECT endpoint_id, stage, host, count(*) AS event_count,
    (max(time) - min(time)) // 1000 AS runtime_s, event_count // nullif(runtime_s, 0) AS throughput
FROM staged_events LEFT JOIN endpoints USING (endpoint_id)
GROUP BY endpoint_id, stage, host
