SELECT endpoint_id, geo, event_id, if(isfinite(price), price, NULL) AS price, ts, ingest_ts
FROM ad_events
WHERE geo IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY endpoint_id, geo ORDER BY ts DESC, ingest_ts DESC, event_id DESC
) = 1
