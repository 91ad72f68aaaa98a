SELECT endpoint_id, seq, event_id, geo, if(isfinite(price), price, NULL) AS price, ts, ingest_ts
FROM ad_events
QUALIFY row_number() OVER (PARTITION BY endpoint_id, seq ORDER BY ingest_ts, event_id) = 1
