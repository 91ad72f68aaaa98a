WITH moves AS (
    SELECT endpoint_id, ts AS time, true AS is_creation FROM ad_events WHERE ts IS NOT NULL
    UNION ALL
    SELECT endpoint_id, ingest_ts, false FROM ad_events
)
SELECT endpoint_id, floor(time / 1000)::BIGINT AS epoch_sec,
    count(*) FILTER (is_creation) AS created, count(*) FILTER (NOT is_creation) AS sent
FROM moves
GROUP BY ALL
