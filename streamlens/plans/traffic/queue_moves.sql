-- Each event with a creation time entering its endpoint's queue, and leaving it.
SELECT endpoint_id, floor(unnest([ts, ingest_ts]) / 1000)::BIGINT AS epoch_sec,
    unnest([1, -1]) AS change
FROM ad_events
WHERE ts IS NOT NULL
