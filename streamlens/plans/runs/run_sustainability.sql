WITH rates AS (
    SELECT run_id, sum(rate) AS sent_rate
    FROM (
        SELECT run_id, avg(amount) AS rate FROM current_samples WHERE metric = 'sent'
        GROUP BY run_id, host
    )
    GROUP BY run_id
)
SELECT run_id,
    (sum(amount) FILTER (metric = 'created'))::BIGINT AS created_total,
    (sum(amount) FILTER (metric = 'sent'))::BIGINT AS sent_total,
    sent_rate,
    max(amount) FILTER (metric = 'queued') AS peak_queue,
    peak_queue <= 10000 AS sustained,
    min(epoch_sec) FILTER (metric = 'queued' AND amount > 10000) AS first_breach_sec
FROM bench_runs LEFT JOIN current_samples USING (run_id) LEFT JOIN rates USING (run_id)
GROUP BY run_id, sent_rate
