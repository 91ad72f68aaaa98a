WITH ranked AS (
    SELECT run_id, latency_ms,
        row_number() OVER (PARTITION BY run_id ORDER BY latency_ms) AS place,
        count(*) OVER (PARTITION BY run_id) AS value_count,
        max(ingest_ts) OVER (PARTITION BY run_id) AS last_ingest_ts
    FROM latencies
    WHERE latency_ms IS NOT NULL
)
SELECT run_id, share::DOUBLE AS quantile, value_count, last_ingest_ts, latency_ms
FROM ranked, unnest([0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 0.999]) AS shares(share)
WHERE place = ceil(share * value_count)
