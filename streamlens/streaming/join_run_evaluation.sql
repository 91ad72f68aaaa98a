WITH ordered AS (
    SELECT count(*) AS result_count, list(latency_ms ORDER BY latency_ms) AS ascending
    FROM incremental_join_job
)
SELECT share::DOUBLE AS quantile, result_count,
    ascending[ceil(share * result_count)::BIGINT] AS latency_ms
FROM ordered, unnest([0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 0.999]) AS shares(share)
