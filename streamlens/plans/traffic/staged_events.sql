-- Each event once per stage that it passed at a known time.
SELECT endpoint_id, seq, 'producer' AS stage, ts AS time FROM ad_events WHERE ts IS NOT NULL
UNION ALL
SELECT endpoint_id, seq, 'consumer', ingest_ts FROM ad_events
