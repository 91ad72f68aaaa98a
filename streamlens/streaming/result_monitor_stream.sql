SELECT run_id, count(*) AS result_count, avg(latency_ms) AS mean_ms, max(latency_ms) AS max_ms,
    max(emit_ts) AS last_emit_ts, max([emit_ts, latency_ms])[2] AS last_latency_ms
FROM results
GROUP BY run_id
