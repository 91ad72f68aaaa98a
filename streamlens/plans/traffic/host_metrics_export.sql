WITH seconds AS (
    SELECT host, epoch_sec, count(*) FILTER (change > 0) AS created,
        count(*) FILTER (change < 0) AS sent,
        (sum(sum(change)) OVER (PARTITION BY host ORDER BY epoch_sec))::BIGINT AS queued
    FROM queue_moves JOIN endpoints USING (endpoint_id)
    GROUP BY host, epoch_sec
)
SELECT host, unnest(['created', 'sent', 'queued']) AS metric, epoch_sec,
    unnest([created, sent, queued]) AS event_count
FROM seconds
